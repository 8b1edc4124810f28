"""What each column of the raw tables holds, before any rule judges it.

Exact distinct counts of many columns at once usually cost one aggregation a
column.  Here every value becomes a row of its column and itself, and equal
ones are counted before they are shuffled, so one scan and one aggregation
serve all columns of all tables, and a column of one value sends one row a task.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispensary.schemas import RAW_SCHEMAS

EPOCH = "timestamp_ntz '1970-01-01 00:00:00'"


def _as_number(field: T.StructField) -> Column:
    """The value of a column that is not text as a whole number in the same order; NULL for text."""
    value = F.col(f"`{field.name}`")
    match field.dataType:
        case T.StringType():
            return F.lit(None).cast("long")
        case T.DecimalType() as kind if kind.precision <= 18:
            return (value * 10 ** kind.scale).cast("long")
        case T.DateType():
            return F.unix_date(value).cast("long")
        case T.TimestampNTZType():
            return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), value)
        case T.IntegralType():
            return value.cast("long")
    raise TypeError(f"cannot profile {field.name} of type {field.dataType.simpleString()}")


def _as_text(number: Column, kind: T.DataType) -> Column:
    """A number made by ``_as_number`` as the text of its value."""
    match kind:
        case T.DecimalType():
            return (number.cast("decimal(20,0)") * F.lit(10 ** -kind.scale if kind.scale else 1).cast(f"decimal({kind.scale + 1},{kind.scale})")
                    ).cast(f"decimal({kind.precision},{kind.scale})").cast("string")
        case T.DateType():
            return F.date_from_unix_date(number.cast("int")).cast("string")
        case T.TimestampNTZType():
            return F.date_format(F.timestamp_add("MICROSECOND", number, F.expr(EPOCH)), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return number.cast("string")


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: rows, NULLs, empty texts, distinct values, and least and greatest value.

    ``tables`` maps names to DataFrames.  Text is compared exactly and by code
    point, numbers and times by value.  A column of an empty table has a row too.
    """
    fields = [(table, field) for table, df in tables.items() for field in df.schema.fields]
    places = {(table, field.name): place for place, (table, field) in enumerate(fields)}

    def values(table: str, df: DataFrame) -> DataFrame:
        cells = [F.struct(F.lit(places[table, f.name]).alias("place"), _as_number(f).alias("number"),
                          (F.col(f"`{f.name}`") if isinstance(f.dataType, T.StringType) else F.lit(None)).cast("string").alias("text"))
                 for f in df.schema.fields]
        return df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")

    cells = reduce(DataFrame.union, [values(table, df) for table, df in tables.items()])
    counted = cells.groupBy("place", "number", "text").agg(F.count(F.lit(1)).alias("rows"))
    missing = F.col("number").isNull() & F.col("text").isNull()
    profiles = counted.groupBy("place").agg(
        F.sum("rows").alias("row_count"), F.sum(F.when(missing, F.col("rows"))).alias("null_count"),
        F.sum(F.when(F.col("text") == "", F.col("rows"))).alias("empty_count"), F.count_if(~missing).alias("distinct_count"),
        *[f(c).alias(f"{name}_{c}") for name, f in (("min", F.min), ("max", F.max)) for c in ("number", "text")])

    def shown(which: str) -> Column:
        """The least or greatest value as text, by the type of its column."""
        kinds: dict[T.DataType, list[int]] = {}
        for place, (_, field) in enumerate(fields):
            kinds.setdefault(field.dataType, []).append(place)
        number = F.col(f"{which}_number")
        return F.coalesce(f"{which}_text", *[F.when(F.col("place").isin(at), _as_text(number, kind))
                                             for kind, at in kinds.items() if not isinstance(kind, T.StringType)])

    names = cells.sparkSession.createDataFrame([(place, table, field.name) for place, (table, field) in enumerate(fields)],
                                               "place int, table_name string, column_name string")
    return names.join(profiles, "place", "left").select(
        "table_name", "column_name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "null_count", "empty_count", "distinct_count")],
        shown("min").alias("min_value"), shown("max").alias("max_value"))


def _column_sql(table: str, field: T.StructField) -> str:
    name, text = f'"{field.name}"', isinstance(field.dataType, T.StringType)
    shown = {which: f"strftime({which}({name}), '%Y-%m-%d %H:%M:%S.%f')" if isinstance(field.dataType, T.TimestampNTZType)
             else f"CAST({which}({name}) AS VARCHAR)" for which in ("min", "max")}
    empty = f"count(*) FILTER (WHERE {name} = '')" if text else "0"
    return (f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count, "
            f"count(*) - count({name}) AS null_count, CAST({empty} AS BIGINT) AS empty_count, count(DISTINCT {name}) AS distinct_count, "
            f"{shown['min']} AS min_value, {shown['max']} AS max_value FROM {table}")


# Reference SQL (DuckDB): one aggregation for each column.
COLUMN_PROFILE_SQL = "\nUNION ALL ".join(_column_sql(table, field) for table, schema in RAW_SCHEMAS.items() for field in schema.fields)
