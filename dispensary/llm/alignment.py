"""Alignment of two tokenizers' tokens over the same text.

Both tokenizers cut the same bytes, so the places where tokens of both end
split a text into groups, and each token of one overlaps a range of the
other's.  The shorter list of token ends drives the search: for a stretch of
its ends, steps of doubling size find how far the longer list has to be read,
and a binary search places each end within.  Ends found in both lists close a
group; the ranks of neighbouring ends differ by the tokens in between, which
are those that overlap.

How often two token ids overlap in the whole corpus tells which ids stand for
each other.  Documents are counted in blocks: a block lists its distinct pairs
once, documents refer to them by number, and the totals come back to each
block alone.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispensary.llm.words import values
from dispensary.session import scratch_folder

STRETCH = 256  # ends of the shorter list that are placed by one search
BLOCK_OVERLAPS = 4_000_000  # a block of documents ends once it has so many
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def end_ranks(driver: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each end in ``driver`` the index of the first end in ``other`` that is not before it.

    Both ascend and have the same last value.
    """
    ranks = np.empty(len(driver), np.int64)
    low = 0
    for at in range(0, len(driver), STRETCH):
        ends = driver[at:at + STRETCH]
        step = len(ends)
        while low + step < len(other) and other[low + step] < ends[-1]:
            step *= 2
        ranks[at:at + STRETCH] = low + np.searchsorted(other[low:low + step + 1], ends)
        low = int(ranks[at + len(ends) - 1])
    return ranks


def align(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How the tokens of A and B that end at the given bytes lie to each other.

    The first two arrays hold the last A and the last B token of each group,
    the other two the A and the B token of each overlap, all by index.
    """
    if len(a_ends) > len(b_ends):
        b_last, a_last, b_links, a_links = align(b_ends, a_ends)
        return a_last, b_last, a_links, b_links
    ranks = end_ranks(a_ends, b_ends)
    common = b_ends[ranks] == a_ends
    # The next token starts within the token that holds this end, or after it where both end.
    first = np.concatenate(([0], (ranks + common)[:-1]))
    overlaps = ranks - first + 1
    a_links = np.repeat(np.arange(len(a_ends)), overlaps)
    b_links = np.arange(len(a_links)) + np.repeat(first - (np.cumsum(overlaps) - overlaps), overlaps)
    return np.flatnonzero(common), ranks[common], a_links, b_links


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable Latin-1 itself, others from 256 up."""
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def merge_ranks(tokenizer: dict) -> dict[bytes, int]:
    """Ids of a byte-level BPE tokenizer's tokens by their bytes, without special ones."""
    letters = byte_of_letter()
    model = tokenizer["model"]
    special = {token["content"] for token in tokenizer.get("added_tokens", [])}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the token ids don't follow the order of the merges")
    return {bytes(letters[c] for c in token): id for token, id in model["vocab"].items() if token not in special}


def piece_bytes(piece: str) -> bytes:
    """The bytes of a sentencepiece piece."""
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("\u2581", " ").encode()


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a sentencepiece model (B) that adds a space in front of a text."""

    def __init__(self, a_json: bytes, b_model: bytes) -> None:
        ranks = merge_ranks(json.loads(a_json))
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        self.b_bytes = [piece_bytes(self.b.id_to_piece(id)) for id in range(self.b.get_piece_size())]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.b_sizes = np.array([len(piece) for piece in self.b_bytes])
        a_names, b_names = [str(id) for id in range(len(self.a_sizes))], [str(id) for id in range(len(self.b_sizes))]
        # A token within its group, the last A token of a group, and the same of B.
        self.names = [n + mark for names, marks in ((a_names, ",|"), (b_names, ",;")) for mark in marks for n in names]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of A and B for a space and the text; none for a text that is null, empty or not spelled by B's pieces."""
        if text:
            # A spells any text, as each byte is a token.
            b = self.b.encode(text)
            if b"".join(map(self.b_bytes.__getitem__, b)) == (" " + text).encode():
                return np.array(self.a.encode_ordinary(" " + text)), np.array(b)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def groups(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> str:
        """The ids of each group, such as ``1,2|3;4|5,6``: those of A and then those of B."""
        names = np.empty(len(a) + len(b), np.int64)
        a_ends, b_ends = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_ends[a_last] = b_ends[b_last] = 1
        # Before an A token come the B tokens of earlier groups, before a B token the A tokens up to its own group.
        b_before, a_before = np.concatenate(([0], b_last + 1)), a_last + 1
        names[np.arange(len(a)) + b_before[np.cumsum(a_ends) - a_ends]] = a + a_ends * len(self.a_sizes)
        names[np.arange(len(b)) + a_before[np.cumsum(b_ends) - b_ends]] = (
            b + b_ends * len(self.b_sizes) + 2 * len(self.a_sizes))
        return "".join(map(self.names.__getitem__, names.tolist()))[:-1]


@lru_cache(maxsize=1)
def _tokenizers(a_json: bytes, b_model: bytes) -> TokenizerPair:
    return TokenizerPair(a_json, b_model)


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _encoded_schema(id: pa.DataType) -> pa.Schema:
    return pa.schema([("id", id), ("block", pa.int64()), *[(c, pa.int64()) for c in COUNTS], ("groups", pa.string()),
                      ("links", pa.binary()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])


def _encode(batches: Iterator[pa.RecordBatch], pair: TokenizerPair, digest: bool) -> Iterator[pa.RecordBatch]:
    """A row for each document, and after those of a block one with its distinct pairs of overlapping ids.

    ``links`` numbers a document's overlaps by the block's pairs, compressed.
    """
    block = TaskContext.get().partitionId() << 32
    rows: list[tuple] = []
    links: list[np.ndarray] = []
    overlaps, schema = 0, None

    def finished() -> pa.RecordBatch:
        numbered = pa.array(np.concatenate([np.zeros(0, np.int64), *links])).dictionary_encode()
        places, ends = numbered.indices.to_numpy(), np.cumsum([len(x) for x in links])
        packed = [pa.compress(x.astype(np.int32).tobytes(), codec="zstd", asbytes=True) for x in np.split(places, ends[:-1])]
        times = np.bincount(places, minlength=len(numbered.dictionary))
        columns = [*zip(*rows)]
        last = [[None], [block], *[[None]] * 6, [numbered.dictionary.to_pylist()], [times.tolist()]]
        whole = [[*columns[0]], [block] * len(rows), *columns[1:], packed, [None] * len(rows), [None] * len(rows)]
        return pa.RecordBatch.from_arrays([pa.array([*a, *b], f.type) for a, b, f in zip(whole, last, schema)], schema=schema)

    for batch in batches:
        schema = schema or _encoded_schema(batch.schema.field(0).type)
        for id, text in zip(values(batch.column(0)), values(batch.column(1))):
            a, b = pair.encode(text)
            if len(a):
                a_last, b_last, a_links, b_links = align(np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b]))
                groups = pair.groups(a, b, a_last, b_last)
                links.append(a[a_links] * len(pair.b_sizes) + b[b_links])
            else:
                a_last, groups = a, ""
                links.append(a)
            if digest and groups:
                groups = sha256(groups.encode()).hexdigest()
            rows.append((id, len(a), len(b), len(a_last), len(links[-1]), groups))
            overlaps += len(links[-1])
            if overlaps >= BLOCK_OVERLAPS:
                yield finished()
                block, rows, links, overlaps = block + 1, [], [], 0
    if rows:
        yield finished()


def _score(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """Adds up what the pairs of a block count for each of its documents."""
    totals = np.zeros(len(pairs) + 1, np.int64)
    best = np.zeros(len(pairs) + 1, np.int64)
    places = pairs["place"].to_numpy()
    totals[places], best[places] = pairs["total"].to_numpy(), pairs["best"].to_numpy()
    sums = []
    for size, packed in zip(documents["n_links"].to_pylist(), documents["links"]):
        links = np.frombuffer(pa.decompress(packed.as_buffer(), 4 * size, codec="zstd"), np.int32) if size else np.zeros(0, np.int32)
        sums.append((int(best[links].sum()), int(totals[links].sum())))
    n_best, count_sum = zip(*sums) if sums else ((), ())
    return (documents.drop_columns(["block", "links"]).append_column("n_best", pa.array(n_best, pa.int64()))
            .append_column("count_sum", pa.array(count_sum, pa.int64())))


def align_tokenizers(docs: DataFrame, a_json: bytes, b_model: bytes, id: str = "doc_id", text: str = "text",
                     digest: bool = False) -> DataFrame:
    """How the tokens of two tokenizers lie to each other in each text, and how usual their pairs are.

    ``a_json`` is the file of a byte-level BPE tokenizer, ``b_model`` that of
    a sentencepiece BPE model.  Both encode a space and the text, special
    tokens being plain text.  A row of the result has ``id``, the tokens
    ``n_a`` and ``n_b``, the groups ``n_groups`` that end in both, the
    overlapping pairs of tokens ``n_links``, and ``groups`` with their ids,
    such as ``1,2|3;4|5,6``, or with ``digest`` its SHA-256.  The count of an
    id pair is how often it overlaps in all texts: ``count_sum`` adds it up
    over the links, ``n_best`` counts links with the highest count of their B id.

    A text that is null, empty or not spelled by its B tokens has none of all
    this.  Repeated ids and rows stay apart.  The encoded texts are written
    under the checkpoint folder, so that they are encoded once.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((a_json, b_model))
    kind = docs.schema[id].dataType
    longs = [T.StructField(c, T.LongType()) for c in ("block", *COUNTS)]
    listed = [T.StructField(c, T.ArrayType(T.LongType())) for c in ("pairs", "times")]
    schema = T.StructType([T.StructField("id", kind), *longs, T.StructField("groups", T.StringType()),
                           T.StructField("links", T.BinaryType()), *listed])
    target = scratch_folder(spark, "alignment")
    (docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
     .mapInArrow(lambda batches: _encode(batches, _tokenizers(*files.value), digest), schema)
     .write.option("compression", "zstd").parquet(target))
    # Read anew for each use, so that the two have columns of their own where they meet again.
    encoded, documents = (spark.read.schema(schema).parquet(target) for _ in range(2))

    b_ids = len(_tokenizers(a_json, b_model).b_sizes)
    pairs = (encoded.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "pair"))
             .select("block", "place", "pair.pairs", "pair.times"))
    totals = pairs.groupBy("pairs").agg(F.sum("times").alias("total")).withColumn("b", F.col("pairs") % b_ids)
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    usual = totals.join(highest, "b").select("pairs", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))
    returned = pairs.join(usual, "pairs").select("block", "place", "total", "best")
    own = documents.where("pairs is null").select("id", "block", *COUNTS, "groups", "links")
    result = T.StructType([T.StructField(id, kind), *[T.StructField(c, T.LongType()) for c in COUNTS], T.StructField("groups", T.StringType()),
                           T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    return (own.withColumnRenamed("id", id).groupBy("block").cogroup(returned.groupBy("block")).applyInArrow(_score, result))
