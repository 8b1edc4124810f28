"""Web pages as WARC archives, and archives as a table of payload chunks.

Every page becomes one record, compressed on its own as the format wants.  Of
pages with the same payload one is a response; the others are revisits that
refer to it and hold no payload.

Payloads can be far larger than a task's memory likes.  The writer compresses
them piece by piece from the column's own buffer.  The reader never holds a
whole record: a payload comes out as rows of a record id and a chunk number,
each with the length and the digest of the payload up to there, so the last
chunk has those of the whole.

Each task writes archives under names of its own, and only those that its
finished attempt lists are read.  What a lost executor leaves behind is ignored.
"""

from __future__ import annotations

import hashlib
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from gzip import GzipFile
from io import BufferedReader
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30  # a task goes on with a new archive after this many compressed bytes
RESPONSE, REVISIT = "response", "revisit"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_MARKS = "!#$%&'()*+,/:;=?@[]~"

ARCHIVES = "archive string, records long, bytes long"
CHUNKS = ("record_id string, record_type string, refers_to string, url string, chunk int, last boolean, "
          "payload_bytes long, payload_digest string, data binary")
CHUNK_TYPE = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
    ("chunk", pa.int32()), ("last", pa.bool_()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("data", pa.binary())])


def _digest(sha1) -> str:
    return b32encode(sha1.digest()).decode()


def _record_uri(id: str | None) -> str:
    return f"<urn:record:{quote(id or '', safe='')}>"


def _record_id(uri: str | None) -> str | None:
    return unquote(uri.strip("<>").removeprefix("urn:record:")) or None if uri else None


def _lines(first: str, fields: dict[str, str | int | None]) -> bytes:
    return "\r\n".join([first, *[f"{k}: {v}" for k, v in fields.items() if v is not None], "", ""]).encode()


def record_pieces(id: str | None, url: str | None, payload: memoryview, refers_to: str | None, date: str) -> Iterator:
    """The bytes of one record, of which the payload's are slices of ``payload``."""
    http = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    revisit = refers_to is not None
    yield _lines("WARC/1.1", {
        "WARC-Type": REVISIT if revisit else RESPONSE,
        "WARC-Record-ID": _record_uri(id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=URI_MARKS),
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "WARC-Refers-To": _record_uri(refers_to) if revisit else None,
        "WARC-Payload-Digest": "sha1:" + _digest(hashlib.sha1(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else len(payload)),
    })
    yield http
    if not revisit:
        for at in range(0, len(payload), CHUNK_BYTES):
            yield payload[at:at + CHUNK_BYTES]
    yield b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], target: str, date: str) -> Iterator[pa.RecordBatch]:
    """Writes the rows of one task and lists the archives they are in."""
    storage, folder = fs.FileSystem.from_uri(target)
    records = size = 0
    name = archive = None

    def finished() -> pa.RecordBatch:
        archive.close()
        return pa.RecordBatch.from_pydict({"archive": [name], "records": [records], "bytes": [size]})

    for batch in batches:
        ids, urls, payloads, refers = batch.columns
        for id, url, payload, refers_to in zip(ids, urls, payloads, refers):
            if archive is None:
                name, records, size = f"{uuid4().hex}.warc.gz", 0, 0
                archive = storage.open_output_stream(f"{folder}/{name}", compression=None)
            squeeze = zlib.compressobj(wbits=31)
            for piece in record_pieces(id.as_py(), url.as_py(), memoryview(payload.as_buffer()), refers_to.as_py(), date):
                size += archive.write(squeeze.compress(piece))
            size += archive.write(squeeze.flush())
            records += 1
            if size >= ARCHIVE_BYTES:
                yield finished()
                archive = None
    if archive is not None:
        yield finished()


def with_first_copy(pages: DataFrame, id: str, payload: str) -> DataFrame:
    """``pages`` with ``_refers_to``: the least id with the same payload, or null where that is the row's own."""
    marked = pages.withColumn("_same", F.sha2(payload, 256))
    firsts = (marked.groupBy("_same").agg(F.min(id).alias("_first"), F.count(F.lit(1)).alias("_pages"))
              .where("_pages > 1").drop("_pages"))
    other = ~F.col(id).eqNullSafe(F.col("_first"))
    return marked.join(firsts, "_same", "left").withColumn("_refers_to", F.when(other, F.col("_first"))).drop("_same", "_first")


def write_archives(pages: DataFrame, target: str, id: str = "page_id", url: str = "url", payload: str = "html",
                   date: datetime | None = None) -> DataFrame:
    """One record for each row of ``pages`` in ``*.warc.gz`` files under ``target``, and the list of those files.

    ``target`` is a new folder that every executor reaches, as a path or a URI
    that Arrow can open.  Text is stored in UTF-8; a null payload is empty.  A
    null URL is left out.  Rows that share the least id of a payload are all
    responses.  Records are dated ``date``, by default now.  The list has
    ``archive``, ``records`` and ``bytes``, and is kept in ``target`` as well.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id).alias("id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    rows = with_first_copy(rows, "id", "payload").select(
        F.col("id").cast("string"), "url", "payload", F.col("_refers_to").cast("string"))
    fs.FileSystem.from_uri(target)[0].create_dir(fs.FileSystem.from_uri(target)[1])
    listed = rows.mapInArrow(lambda batches: _write(batches, target, stamp), ARCHIVES)
    listed.write.parquet(f"{target}/archives")
    return pages.sparkSession.read.schema(ARCHIVES).parquet(f"{target}/archives")


def _fields(stream) -> tuple[dict[str, str], int]:
    """Header fields up to and with the empty line, by name in lower case, and their size in bytes."""
    fields: dict[str, str] = {}
    size = 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields, size


def _skip(stream, count: int) -> None:
    while count > 0:
        count -= len(stream.read(min(count, CHUNK_BYTES))) or count


def read_chunks(stream, with_data: bool = True) -> Iterator[tuple]:
    """The payload chunks of an uncompressed archive, as values of ``CHUNKS``; records of other types are passed over."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        record, _ = _fields(stream)
        left, kind = int(record["content-length"]), record["warc-type"]
        if kind not in (RESPONSE, REVISIT):
            _skip(stream, left)
            continue
        http, head_size = _fields(stream)  # the status line is read as one more field
        left -= head_size
        about = (_record_id(record["warc-record-id"]), kind, _record_id(record.get("warc-refers-to")), record.get("warc-target-uri"))
        if kind == REVISIT:
            _skip(stream, left)
            yield *about, 0, True, int(http["content-length"]), record["warc-payload-digest"].removeprefix("sha1:"), None
            continue
        sha1, size, chunk = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(left, CHUNK_BYTES))
            if left and not data:
                raise EOFError(f"the record of {about[0]} is cut off")
            left -= len(data)
            size += len(data)
            sha1.update(data)
            yield *about, chunk, not left, size, _digest(sha1), data if with_data else None
            chunk += 1
            if not left:
                break


def _read(batches: Iterator[pa.RecordBatch], source: str, with_data: bool) -> Iterator[pa.RecordBatch]:
    storage, folder = fs.FileSystem.from_uri(source)
    for batch in batches:
        for name in batch.column(0).to_pylist():
            rows, size = [], 0
            with storage.open_input_stream(f"{folder}/{name}", compression=None) as packed:
                for row in read_chunks(BufferedReader(GzipFile(fileobj=packed), CHUNK_BYTES), with_data):
                    rows.append(row)
                    size += len(row[-1] or b"")
                    if size >= 4 * CHUNK_BYTES or len(rows) >= 10_000:
                        yield _batch(rows)
                        rows, size = [], 0
            if rows:
                yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), CHUNK_TYPE.types)],
                                      schema=CHUNK_TYPE)


def read_archives(spark: SparkSession, source: str, with_data: bool = True) -> DataFrame:
    """The records of all archives that ``write_archives`` listed under ``source``, one row per payload chunk.

    ``payload_bytes`` and ``payload_digest`` (SHA-1 in base 32) cover the
    payload up to and with the chunk.  A revisit is a single row with those of
    the payload it refers to, and no data.  Without ``with_data`` the payloads
    are read and checked but left out.
    """
    listed = spark.read.schema(ARCHIVES).parquet(f"{source}/archives").select("archive")
    # One archive a task; their number is that of the tasks that wrote them.
    return listed.repartition(max(1, listed.count())).mapInArrow(lambda batches: _read(batches, source, with_data), CHUNKS)
