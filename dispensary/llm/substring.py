"""Removal of passages that occur more than once.

A passage is a window of ``window`` consecutive words.  Comparing every window
of a corpus is costly, so the search goes level by level: windows of a short
length are compared first, only those found at another place too are extended
to twice that length, and so on up to the full length.

Spans of windows travel as one integer, the first window's place in the high
half and the last one's in the low half, as most of what is shuffled is spans.

At the short lengths a full window is represented by the smallest hash among
the short windows in it.  Equal full windows choose the same one, so where
that is found nowhere else, the full window isn't either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from dispensary.llm.words import values

WINDOW_WORDS = 35
SHORTEST_WORDS = 16
BATCH_WORDS = 400_000
LOW_HALF = (1 << 32) - 1


def levels(window: int, shortest: int = SHORTEST_WORDS) -> list[int]:
    """Window lengths to compare, each at most twice the one before; the last is ``window``."""
    lengths = [window]
    while lengths[0] >= 2 * shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each ``length`` consecutive word hashes, put together from two windows of half the length."""
    if length == 1:
        return words
    half = (length + 1) // 2
    halves = window_hashes(words, half)
    mixed = (halves[:len(halves) - (length - half)] * np.uint64(0x9E3779B97F4A7C15)
             + halves[length - half:]) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def lowest_places(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of each ``width`` consecutive values, the leftmost if there are several."""
    places, step = np.arange(len(values)), 1
    while step < width:
        hop = min(step, width - step)
        left, right = places[:-hop], places[hop:]
        places = np.where(values[right] < values[left], right, left)
        step += hop
    return places


def _first_of_runs(*columns: np.ndarray) -> np.ndarray:
    """Where a run begins: the first row, and each that differs from the one before in a column."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _sightings(docs: list[tuple[int, list[bytes], list[int] | None]], window: int, length: int,
               group: int) -> dict[str, np.ndarray | list]:
    """What some documents tell about their windows of ``length`` words.

    A sighting holds the ``span`` of some windows of a document, all with the
    same smallest hash ``key`` among their windows of ``group`` words, and at
    the full length the ``hashes`` to compare under that key.  Windows that
    these documents hold twice are ``known`` to repeat; each of them is
    reported once more without a document, for documents elsewhere.
    """
    counts = np.array([len(words) for _, words, _ in docs])
    ends = np.cumsum(counts)
    begins = ends - counts
    digest = xxhash.xxh3_64_intdigest
    words = np.fromiter((digest(w) for _, doc, _ in docs for w in doc), dtype=np.uint64, count=int(ends[-1]))
    owner = np.repeat(np.arange(len(docs)), counts)
    alive = np.zeros(len(words) + 1, dtype=np.int64)
    for begin, count, (_, _, spans) in zip(begins, counts, docs):
        for span in [int(count) - window] if spans is None else spans:
            alive[begin + (span >> 32)] += 1
            alive[begin + (span & LOW_HALF) + 1] -= 1
    at = np.flatnonzero(np.cumsum(alive)[:-1] > 0)
    grams = window_hashes(words, group)
    place = lowest_places(grams, window - group + 1)[at]
    keys = grams[place]
    full = window_hashes(words, window)[at] if length == window else keys
    if length < window:  # windows with the same smallest hash at the same place say the same
        first = _first_of_runs(place)
        stop = at[np.append(first[1:], len(at)) - 1]
        at, place, keys, full = at[first], place[first], keys[first], full[first]
    else:
        stop = at
    _, where, which, often = np.unique(full, return_index=True, return_inverse=True, return_counts=True)
    twice = often[which] > 1
    told = np.zeros(len(at), dtype=bool)
    told[where[often > 1]] = True
    row_keys = np.array([row for row, _, _ in docs], dtype=np.int64)
    out: dict[str, list] = {"key": [], "row": [], "span": [], "known": []}
    if length == window:
        out["hashes"] = []
    for chosen, known, named in ((~twice, False, True), (twice, True, True), (told, False, False)):
        i = np.flatnonzero(chosen)
        if not len(i):
            continue
        # Neighbouring windows under one key travel together.
        first = _first_of_runs(place[i], i - np.arange(len(i))) if length == window else np.arange(len(i))
        last = np.append(first[1:], len(i)) - 1
        doc = owner[at[i[first]]]
        rows = row_keys[doc]
        out["key"].append(rows if known else keys[i[first]].view(np.int64))
        out["row"].append(pa.array(rows, mask=np.full(len(rows), not named)))
        out["span"].append((at[i[first]] - begins[doc] << 32) + stop[i[last]] - begins[doc])
        out["known"].append(np.full(len(first), known))
        if length == window:
            out["hashes"].append(pa.nulls(len(first), pa.list_(pa.int64())) if known else pa.ListArray.from_arrays(
                pa.array(np.append(first, len(i)).astype(np.int32)), pa.array(full[i].view(np.int64))))
    return out


def _batches(batches: Iterator[pa.RecordBatch], window: int, text: str) -> Iterator[list]:
    """Documents with at least one window, in lists of about ``BATCH_WORDS`` words."""
    docs, total = [], 0
    for batch in batches:
        spans = batch["spans"] if "spans" in batch.schema.names else None
        texts = batch["doc"].field(text).cast(pa.string()).cast(pa.binary())
        for i, row in enumerate(batch["row"].to_pylist()):
            words = (texts[i].as_py() or b"").split()
            if len(words) >= window:
                docs.append((row, words, None if spans is None else spans[i].as_py()))
                total += len(words)
                if total >= BATCH_WORDS:
                    yield docs
                    docs, total = [], 0
    if docs:
        yield docs


def _repeated(docs: DataFrame, text: str, window: int, length: int, group: int) -> DataFrame:
    """Per document the spans of windows that repeat at this length: ``row`` and ``spans``."""
    def sightings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _batches(batches, window, text):
            columns = _sightings(part, window, length, group)
            for k in range(len(columns["key"])):
                yield pa.RecordBatch.from_pydict({name: columns[name][k] for name in columns})

    hashes = ", hashes array<long>" if length == window else ""
    seen = docs.mapInArrow(sightings, f"key long, row long, span long, known boolean{hashes}")
    repeats = F.col("row").isNotNull() & (F.col("known") | (F.col("n") > 1))
    if length < window:
        found = seen.withColumn("n", F.count("*").over(Window.partitionBy("key", "known"))).where(repeats)
    else:
        each = seen.repartition("key").select("key", "row", "span", "known", F.posexplode_outer("hashes").alias("i", "hash"))
        counted = each.withColumn("n", F.count("*").over(Window.partitionBy("key", "hash"))).where(repeats)
        start = F.shiftright("span", 32)
        first = F.min(F.when(F.col("known"), start).otherwise(start + F.col("i")))
        last = F.max(F.when(F.col("known"), F.col("span").bitwiseAND(F.lit(LOW_HALF))).otherwise(start + F.col("i")))
        # All windows of one sighting share words, so those that repeat cover one stretch.
        found = counted.groupBy("key", "row", "span").agg((F.shiftleft(first, 32) + last).alias("found")).select(
            "row", F.col("found").alias("span"))
    return found.groupBy("row").agg(F.collect_list("span").alias("spans"))


def _without(texts: pa.Array, spans: pa.Array, window: int) -> pa.Array:
    """Words, removed words and remaining text of each document."""
    counts, removed, kept = [], [], []
    for text, covered in zip(values(texts.cast(pa.binary())), values(spans)):
        words = (text or b"").split()
        keep = np.ones(len(words), dtype=bool)
        for span in covered or ():
            keep[span >> 32:(span & LOW_HALF) + window] = False
        counts.append(len(words))
        removed.append(int(len(words) - keep.sum()))
        kept.append(b" ".join([words[i] for i in np.flatnonzero(keep)] if covered else words).decode("utf-8"))
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                       pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text",
                             window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``, the text without repeated passages.

    Each word goes that lies in a window of ``window`` words which also starts
    anywhere else, in the same document or another, copies included; no
    occurrence is spared.  The words left are joined by one space.  Windows
    are judged on the texts as given, not on what is left of them.  A null
    text has no words.  Rows repeated whole count as copies of each other.
    Columns named like the three new ones are replaced.
    """
    row = F.xxhash64(F.col(id), F.col(text)).alias("row")
    lengths = levels(window)
    texts = docs.select(row, F.struct(F.col(text)).alias("doc"))
    # Whole rows, as the last step needs them, so that all joins read the same shuffled rows.
    whole = docs.select(row, F.struct(*[F.col(c) for c in docs.columns]).alias("doc"))
    spans = None
    for n, length in enumerate(lengths):
        at = texts if spans is None else whole.join(spans, "row")
        spans = _repeated(at, text, window, length, lengths[max(0, n - (length == window))])

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _without(texts, spans, window)

    result = without(F.col("doc")[text].cast("string"), F.col("spans")).alias("result")
    found = whole.join(spans, "row", "left").select("doc", result)
    columns = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("n_words", "n_removed", "kept")]
    return found.select(*columns, "result.n_words", "result.n_removed", "result.kept")
