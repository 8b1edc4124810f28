"""Earlier and later rows within ordered groups, without putting a group in one task.

``lag`` over a window partitioned by the group alone sends every row of a
group to one task; one customer with a large share of all fills would stall
the job.  ``previous_in_group`` cuts each group into periods, such as days.
Within a period ``lag`` finds the previous row.  The first row of a period
follows the last row of the period before it, which a second ``lag`` finds
among the first and last rows of all periods: two rows per period, however
large the group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                      carry_cols: Sequence[str], period: Column, prefix: str = "prev_") -> DataFrame:
    """``df`` plus ``<prefix><col>`` for each carry column: its value on the previous row of the group.

    Rows are ordered by ``order_cols`` within each group of ``group_cols``
    (ascending, which should make the order total); the first row of a group
    gets NULLs.  Group values are compared NULL-safely.  ``period`` must never
    fall along that order, such as the date of a leading time column.
    """
    within = Window.partitionBy(*group_cols, "_period").orderBy(*order_cols)
    across = Window.partitionBy(*group_cols).orderBy(*order_cols)

    def previous(window) -> dict[str, Column]:
        return {prefix + c: F.lag(c).over(window) for c in carry_cols}

    marked = df.withColumn("_period", period).withColumns({
        **previous(within),
        "_first": F.lag(F.lit(True)).over(within).isNull(),
        "_last": F.lead(F.lit(True)).over(within).isNull(),
    })
    firsts = marked.where("_first or _last").withColumns(previous(across)).where("_first")
    return marked.where("not _first").unionByName(firsts).drop("_period", "_first", "_last")


def least_after(df: DataFrame, group_cols: Sequence[str], order: Column, value: Column, period: Column,
                name: str = "least_after") -> DataFrame:
    """``df`` plus ``name``: the least ``value`` among rows of the group whose ``order`` is strictly higher.

    A running minimum from the end of each group, again without putting a
    group in one task: within a period a window finds it, and the least values
    of all later periods take one row per period.  ``order`` is a whole number
    without NULLs and ``period`` must never fall along it.  Group values are
    compared NULL-safely; NULL values are skipped.
    """
    marked = df.withColumns({"_group": F.struct(*group_cols), "_period": period, "_order": order, "_value": value})
    latest_first = Window.partitionBy("_group", "_period").orderBy(F.col("_order").desc())
    within = marked.withColumn("_own", F.min("_value").over(latest_first.rangeBetween(Window.unboundedPreceding, -1)))
    later = Window.partitionBy("_group").orderBy(F.col("_period").desc()).rowsBetween(Window.unboundedPreceding, -1)
    periods = (marked.groupBy("_group", "_period").agg(F.min("_value").alias("_least"))
               .select("_group", "_period", F.min("_least").over(later).alias("_later")))
    return (within.join(periods, ["_group", "_period"]).withColumn(name, F.least("_own", "_later"))
            .drop("_group", "_period", "_order", "_value", "_own", "_later"))
