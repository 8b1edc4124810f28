"""The run clock and calendar helpers.

A staging run reads the clock once: every rule that compares with "now" and
every load-time column uses the same zone-less ``as_of`` value, so a rerun
with the same ``as_of`` stages exactly the same rows.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

# Default run clock: the first instant after the 2024 business year.
DEFAULT_AS_OF = datetime(2025, 1, 1, 0, 0, 0)


def as_of_value(as_of: datetime | str | None) -> datetime:
    """Normalise a clock given as ``datetime``, ISO text or ``None`` (default)."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        return datetime.fromisoformat(as_of)
    if isinstance(as_of, datetime):
        return as_of
    if isinstance(as_of, date):
        return datetime(as_of.year, as_of.month, as_of.day)
    raise TypeError(f"as_of must be a datetime or ISO text, not {type(as_of).__name__}")


def clock_text(as_of: datetime | str | None) -> str:
    """``as_of`` as ``yyyy-MM-dd HH:mm:ss`` text."""
    return as_of_value(as_of).strftime("%Y-%m-%d %H:%M:%S")


def as_of_timestamp(as_of: datetime | str | None) -> Column:
    """``as_of`` as a ``timestamp_ntz`` literal (no session time zone involved)."""
    return F.lit(clock_text(as_of)).cast(TimestampNTZType())


def as_of_date(as_of: datetime | str | None) -> Column:
    """The calendar date of ``as_of`` as a ``date`` literal."""
    return F.lit(as_of_value(as_of).date().isoformat()).cast(DateType())


def month_text(ts: Column) -> Column:
    """``YYYY-MM`` text of a timestamp or date; NULL stays NULL."""
    return F.date_format(ts, "yyyy-MM")
