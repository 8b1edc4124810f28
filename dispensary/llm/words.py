"""Words of a text: runs of anything but ASCII white space.

``bytes.split`` cuts UTF-8 text at the same characters, so Python code and
column expressions agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def values(column: pa.Array, at_once: int = 256) -> Iterator:
    """The values of an Arrow column as Python objects, of which only some exist at a time."""
    for at in range(0, len(column), at_once):
        yield from column.slice(at, at_once).to_pylist()
