"""WARC archives: written, read back, and read by a plain parser of the format."""

import base64
import glob
import gzip
import hashlib
import random
from collections import defaultdict

from dispensary.llm import warc


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def odd_pages():
    """Pages made up for this test: copies, nulls, marks of the format inside payloads, and one of several chunks."""
    dice = random.Random(2)
    long = "".join(chr(dice.choice([65, 10, 233, 0x1F600])) for _ in range(1_200_000))
    texts = ["<p>a</p>", "", None, "WARC/1.1\r\nContent-Length: 9\r\n\r\n", "\r\n\r\n", long, long + "!", "\x00é"]
    pages = [(i, f"http://a.example/{i}?q=ü x\r\n", dice.choice(texts)) for i in range(60)]
    return pages + [(100, None, long), (101, "", "only here"), (5, "again", "<p>a</p>")]


def test_round_trip(spark, tmp_path):
    pages = odd_pages()
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    listed = warc.write_archives(table, str(tmp_path / "a"))
    assert listed.selectExpr("sum(records)").first()[0] == len(pages)
    found = defaultdict(list)
    for row in warc.read_archives(spark, str(tmp_path / "a")).collect():
        found[row.record_id, row.record_type, row.refers_to].append(row)
    owners = defaultdict(list)
    for id, _, html in pages:
        owners[(html or "").encode()].append(id)
    texts = sorted((str(id), (html or "").encode()) for id, _, html in pages)
    seen = []
    for (id, kind, refers_to), chunks in found.items():
        ends = [c for c in chunks if c.last]
        for end in ends:
            payload = next(p for p in owners if digest(p) == end.payload_digest)
            seen.append((id, payload))
            first = min(owners[payload])
            assert end.payload_bytes == len(payload)
            assert (kind, refers_to) == (("response", None) if int(id) == first else ("revisit", str(first)))
            if kind == "response" and len(ends) == 1:
                parts = sorted(chunks, key=lambda c: c.chunk)
                assert b"".join(c.data for c in parts) == payload and len(parts) == max(1, -(-len(payload) // warc.CHUNK_BYTES))
                done = 0
                for part in parts:
                    done += len(part.data)
                    assert part.payload_bytes == done and part.payload_digest == digest(payload[:done])
    assert sorted(seen) == texts


def test_files_follow_the_format(spark, tmp_path):
    """Every record is a gzip member; lengths and the two line ends after each block are right."""
    table = spark.createDataFrame(odd_pages()[:20], "page_id long, url string, html string")
    warc.write_archives(table, f"file://{tmp_path}/a")
    records = 0
    for path in glob.glob(f"{tmp_path}/a/*.warc.gz"):
        content = gzip.open(path).read()
        while content:
            head, _, rest = content.partition(b"\r\n\r\n")
            fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
            assert head.startswith(b"WARC/1.1\r\n") and {b"WARC-Type", b"WARC-Record-ID", b"WARC-Date"} <= set(fields)
            size = int(fields[b"Content-Length"])
            assert rest[size:size + 4] == b"\r\n\r\n"
            if fields[b"WARC-Type"] == b"response":
                assert fields[b"WARC-Payload-Digest"].decode() == "sha1:" + digest(rest[:size].partition(b"\r\n\r\n")[2])
            content = rest[size + 4:]
            records += 1
    assert records == 20


def test_no_pages(spark, tmp_path):
    table = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.write_archives(table, str(tmp_path / "a")).count() == 0
    assert warc.read_archives(spark, str(tmp_path / "a")).count() == 0
