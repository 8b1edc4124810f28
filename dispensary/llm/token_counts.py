"""Token counts of the sections of a document.

Encoding each section on its own gives other tokens than training on the whole
document sees.  So each document is encoded once, every token is mapped to the
character it starts in, and the tokens are joined to the sections by interval.
A token that crosses a border counts for the section in which it starts.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispensary.llm import bpe
from dispensary.llm.words import values


@lru_cache(maxsize=2)
def _token_lengths(vocabulary: bytes) -> np.ndarray:
    sizes = {rank: len(token) for rank, token in bpe._codec(vocabulary).token_bytes.items()}
    lengths = np.zeros(max(sizes) + 1, dtype=np.int64)
    lengths[list(sizes)] = list(sizes.values())
    return lengths


def line_starts(text: np.ndarray) -> np.ndarray:
    """Characters at which the lines of a UTF-8 text start; a line ends with its line feed."""
    places = np.flatnonzero(text == 10) + 1
    return np.concatenate(([0], np.cumsum((text & 0xC0) != 0x80)[places[places < len(text)] - 1]))


def tokens_by_section(text: bytes, ids: np.ndarray, lengths: np.ndarray, starts: np.ndarray,
                      stops: np.ndarray | None = None) -> np.ndarray:
    """Tokens that start in each section; ``starts`` rise and sections don't overlap."""
    data = np.frombuffer(text, dtype=np.uint8)
    sizes = lengths[ids]
    character = (np.cumsum((data & 0xC0) != 0x80) - 1)[np.cumsum(sizes) - sizes]
    section = np.searchsorted(starts, character, side="right") - 1
    inside = section >= 0
    if stops is not None:
        inside &= character < stops[section]
    return np.bincount(section[inside], minlength=len(starts))


def count_tokens(docs: DataFrame, vocabulary: bytes, id: str = "doc_id", text: str = "text",
                 sections: str | None = None) -> DataFrame:
    """``id``, ``section`` from 0 and ``n_tokens`` for every section of every document.

    ``sections`` names a column of arrays of structs with the characters
    ``start`` and ``stop`` (exclusive) of each section, in order and without
    overlap; tokens outside all of them aren't counted.  Without it the
    sections are the lines of the text.  A null or empty text is one line
    without tokens; a document without sections gives no row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<long>")
    def counts(texts: pa.Array, *given: pa.Array) -> pa.Array:
        ids = bpe.encode_texts(texts, shared.value)
        lengths = _token_lengths(shared.value)
        offsets, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
        out = []
        for i, document in enumerate(values(texts.cast(pa.binary()))):
            document = document or b""
            if given:
                spans = given[0][i].as_py() or []
                starts, stops = (np.array([s[k] for s in spans], dtype=np.int64) for k in ("start", "stop"))
            else:
                starts, stops = line_starts(np.frombuffer(document, dtype=np.uint8)), None
            own = flat[offsets[i]:offsets[i + 1]]
            out.append(tokens_by_section(document, own, lengths, starts, stops) if len(own) and len(starts)
                       else np.zeros(len(starts), dtype=np.int64))
        ends = np.concatenate(([0], np.cumsum([len(o) for o in out]))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(out) if out else [], pa.int64()))

    columns = [F.col(text)] + ([F.col(sections)] if sections else [])
    return docs.select(F.col(id), F.posexplode(counts(*columns)).alias("section", "n_tokens"))
