"""Near-duplicate texts by SimHash fingerprints.

Two fingerprints that differ in at most ``max_bits`` bits are cut into so few
segments that one segment differs in at most one bit.  Each segment is indexed
once for each of its bits with that bit masked out, so such segments share a
key, an equality join finds the pair, and the whole fingerprints are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensary.llm.components import component_labels
from dispensary.llm.words import values
from dispensary.session import checkpoint_root

SHINGLE_WORDS, MAX_BITS, HASH_SEED, BITS = 3, 3, 42, 64


def text_fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The bits set in over half the hashes of a text's shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    count = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), dtype="<u8", count=count)
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, count, 65_536):
        part = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """The 64-bit fingerprint of a text column as a long; 0 for a null text."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t or b"", shingle) for t in values(texts.cast(pa.binary()))], pa.int64())

    return fingerprints(text)


def close_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of the distinct longs ``fingerprint`` that differ in 1 to ``max_bits`` bits."""
    segments = max_bits // 2 + 1
    bounds = [BITS * k // segments for k in range(segments + 1)]
    masks, first_bits = [], []
    for low, high in zip(bounds, bounds[1:]):
        for bit in range(low, high):
            mask = ((1 << high) - (1 << low)) & ~(1 << bit)
            masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
        first_bits.append(low)
    variants = fingerprints.select(
        F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("bit", "mask"),
        "fingerprint").select("bit", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint")
    left, right = variants.alias("x"), variants.alias("y")
    a, b, bit = F.col("x.fingerprint"), F.col("y.fingerprint"), F.col("x.bit")
    differ = a.bitwiseXOR(b)
    # Equal segments share all their keys and are reported for the first only.
    once = (F.expr("shiftright(x.fingerprint ^ y.fingerprint, x.bit) & 1") == 1) | bit.isin(first_bits)
    return left.join(right, (bit == F.col("y.bit")) & (F.col("x.key") == F.col("y.key")) & (a < b) & once
                     & (F.bit_count(differ) <= max_bits)).select(a.alias("a"), b.alias("b"))


def _linked(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``distinct``, which has each ``fingerprint`` once, with the ``component`` that a chain of close fingerprints joins."""
    labels = component_labels(close_pairs(distinct.select("fingerprint"), max_bits))
    return (distinct.join(labels, F.col("fingerprint") == F.col("node"), "left")
            .select(*distinct.columns, F.coalesce("component", "fingerprint").alias("component")))


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id``, the smallest id that a chain of close fingerprints reaches.

    Texts without words, null ones included, have fingerprint 0 and are linked
    like any other.  Copies share a fingerprint and take part in the search
    once.  Each row of ``docs`` gives a row, repeated rows too.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select(F.col(id), fingerprint(F.col(text), shingle).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min(id).alias("first_id")).checkpoint()
    placed = _linked(distinct, max_bits).checkpoint()
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(id, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id, a null id last.

    Of rows with the same id, repeated ones included, a hash of the row's
    values picks one.
    """
    checkpoint_root(docs.sparkSession)
    hashed = [f.name for f in docs.schema if "map<" not in f.dataType.simpleString()]  # maps have no hash
    order = F.struct(F.col(id).isNull().alias("unnamed"), F.col(id).alias("id"), F.xxhash64(*hashed).alias("hash"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), order.alias("order"),
                       fingerprint(F.col(text), shingle).alias("fingerprint"))
    first = rows.groupBy("fingerprint").agg(F.min("order").alias("order"), F.min_by("row", "order").alias("row")).checkpoint()
    kept = (_linked(first.select("fingerprint", "order"), max_bits).groupBy("component")
            .agg(F.min(F.struct("order", "fingerprint")).alias("first")).select("first.fingerprint"))
    return first.join(kept, "fingerprint", "left_semi").select("row.*")
