"""Reading raw tables with their declared schemas.

A raw table is read whole, its column names lower-cased, and then conformed
to the declared schema by name: declared columns in declared order, cast to
the declared types, absent columns as typed NULLs.  Parquet keeps column
pruning and filter pushdown: a query that touches three columns reads three.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dispensary.schemas import RAW_SCHEMAS


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case."""
    return df.toDF(*[c.lower() for c in df.columns])


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Declared columns, in declared order, cast to declared types.

    Columns are matched by lower-case name; a declared column the input lacks
    comes out as NULL of its type.  Under ANSI mode a value that does not fit
    its type fails the read rather than turning silently into NULL.
    """
    present = {c.lower(): c for c in df.columns}
    return df.select(*[
        (F.col(f"`{present[f.name]}`").cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType))
        .alias(f.name)
        for f in schema.fields
    ])


def table_path(source_dir: str, table: str) -> str:
    """Location of a raw table inside a folder of ``<table>.parquet`` files."""
    return os.path.join(source_dir, f"{table}.parquet")


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a whole table and lower-case its column names."""
    return lower_case_columns(spark.read.format(fmt).load(path))


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One of the six raw tables from ``source_dir``, conformed to its declared schema."""
    return conform_schema(scan_table(spark, table_path(source_dir, table)), RAW_SCHEMAS[table])
