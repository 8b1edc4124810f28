"""Exact decimal ratios with half-up rounding.

Spark's ``avg`` and decimal ``/`` round the quotient to a fixed number of
places (six or more) before any later ``round``, so ``round(avg(x), 2)`` can
round twice and land a cent off (100.00 / 20001 would give 0.01, not 0.00).
The helpers here compute ``round_half_up(num / den, scale)`` with integer
arithmetic on ``decimal(38, 0)`` values, which is exact for every input the
pharmacy tables can hold.  Rounding is half away from zero, as ``ROUND`` does
on exact numerics.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WIDE = DecimalType(38, 0)
TOTAL = DecimalType(20, 2)


def _as_integer(col: Column, col_scale: int, common_scale: int) -> Column:
    """``col × 10^common_scale`` as an integral ``decimal(38,0)`` (exact)."""
    return (col.cast(DecimalType(38, col_scale)) * F.lit(10 ** common_scale)).cast(WIDE)


def _floor_div(a: Column, b: Column) -> Column:
    """``a div b`` for non-negative integral decimals with ``b > 0``, exactly.

    ``a - a % b`` is a multiple of ``b``, so the decimal quotient has no
    fractional part to round.
    """
    return ((a - a % b) / b).cast(WIDE)


def _unit(scale: int) -> Column:
    """``10^-scale`` as an exact decimal literal."""
    return F.lit(str(10 ** -scale) if scale else "1").cast(DecimalType(scale + 1, scale))


def half_up_ratio(num: Column, den: Column, scale: int = 2, num_scale: int = 0, den_scale: int = 0,
                  out_precision: int = 20) -> Column:
    """``num / den`` rounded half-up to ``scale`` places, as an exact decimal.

    ``num`` and ``den`` are integral or decimal columns with at most
    ``num_scale`` and ``den_scale`` fractional digits (2 for money).  The
    result is NULL when either side is NULL or ``den`` is 0, and has type
    ``decimal(out_precision, scale)``.
    """
    common = max(num_scale, den_scale)
    n = _as_integer(num, num_scale, common)
    d = _as_integer(den, den_scale, common)
    n_shifted = (F.abs(n) * F.lit(10 ** scale)).cast(WIDE)
    # A zero denominator gives NULL; divide by 1 there so no branch can fail.
    d_safe = F.when(d == 0, F.lit(1).cast(WIDE)).otherwise(F.abs(d))
    magnitude = _floor_div(n_shifted * F.lit(2) + d_safe, d_safe * F.lit(2))
    negative = (n < 0) != (d < 0)
    q = F.when(d == 0, F.lit(None).cast(WIDE)).when(negative, -magnitude).otherwise(magnitude)
    return (q * _unit(scale)).cast(DecimalType(out_precision, scale))


def money_mean(total: Column, count: Column) -> Column:
    """Exact money sum / count, half-up to the cent: ``decimal(20,2)``."""
    return half_up_ratio(total, count, scale=2, num_scale=2)


def percent(part: Column, whole: Column, scale: int = 2) -> Column:
    """``100 × part / whole`` of counts, half-up to ``scale`` places."""
    return half_up_ratio(part.cast("long") * F.lit(100), whole, scale=scale)


def money_percent(part: Column, whole: Column, scale: int = 2) -> Column:
    """``100 × part / whole`` of money amounts, half-up to ``scale`` places."""
    return half_up_ratio(part * F.lit(100), whole, scale=scale, num_scale=2, den_scale=2)


def money_sum(col: Column | str) -> Column:
    """Exact sum of a money column as ``decimal(20,2)``; NULL inputs are skipped."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(TOTAL)


def money_or_zero(col: Column | str) -> Column:
    """``0.00`` in place of a NULL money total."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast(TOTAL), F.lit(0).cast(TOTAL))


def half_up_sql(num: str, den: str, scale: int = 2, num_scale: int = 0, den_scale: int = 0) -> str:
    """The same rounding as DuckDB SQL text over integer arithmetic, for reference queries."""
    common = max(num_scale, den_scale)
    n = f"CAST(({num}) * {10 ** common} AS HUGEINT)"
    d = f"CAST(({den}) * {10 ** common} AS HUGEINT)"
    safe = f"greatest(abs({d}), 1)"
    mag = f"((2 * abs({n}) * {10 ** scale} + {safe}) // (2 * {safe}))"
    q = f"(CASE WHEN {d} = 0 THEN NULL WHEN ({n} < 0) <> ({d} < 0) THEN -{mag} ELSE {mag} END)"
    unit = f"CAST('{10 ** -scale if scale else 1}' AS DECIMAL({scale + 1},{scale}))"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * {unit} AS DECIMAL(20,{scale}))"


def money_mean_sql(total: str, count: str) -> str:
    """DuckDB text of :func:`money_mean`."""
    return half_up_sql(total, count, 2, num_scale=2)


def percent_sql(part: str, whole: str, scale: int = 2) -> str:
    """DuckDB text of :func:`percent`."""
    return half_up_sql(f"100 * ({part})", whole, scale)


def ratio_order_key(num: Column, den: Column, digits: int = 26) -> Column:
    """``floor(num × 10^digits / den)`` for counts ``0 <= num``, ``den > 0``: sorts like ``num / den``.

    Two different ratios of counts below 10^10 differ by at least 10^-20, so
    this integral key orders them exactly and gives equal ratios equal keys,
    which a rounded decimal or a double cannot promise.
    """
    n = (num.cast(WIDE) * F.lit(str(10 ** digits)).cast(WIDE)).cast(WIDE)
    d = F.when(den.cast(WIDE) == 0, F.lit(1).cast(WIDE)).otherwise(den.cast(WIDE))
    return _floor_div(n, d)
