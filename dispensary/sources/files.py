"""File sinks and sources: CSV extracts, named datasets and run folders.

Writes go through Spark's file commit protocol: a job's files become
visible only when the job commits, so a failed write leaves no partial
table behind.  Runs that must publish several tables together write them
under one run folder and mark the run complete last (see ``jobs.staging``).
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dispensary.session import checkpoint_root

# Options of the dashboard CSV format: quotes where needed, NULL as an empty
# field and empty text as a quoted one, values written exactly as they are.
CSV_VALUES = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_ROW_END = "\r\n"
# Stands for NULL while reading, so that only fields without quotes become NULL.
_NO_VALUE = "\ufdd0"


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write ``df`` as CSV with upper-case headers, replacing ``path``; returns rows written.

    Rows end in CRLF; line ends inside text stay as they are, for which
    Spark's own CSV sink would write CRLF too.  The count is observed while
    writing, so no second pass is needed.  ``single_file`` puts the rows in one
    file, which suits small extracts only.
    """
    out = df.toDF(*[c.upper() for c in df.columns])
    if single_file:
        out = out.coalesce(1)
    seen = Observation()
    header = ",".join(out.columns) + CSV_ROW_END
    # The lower 33 bits of the id number the rows of a partition, each of which becomes a file with its own header.
    opens_file = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    row = F.to_csv(F.struct(*[F.col(f"`{c}`") for c in out.columns]), {**CSV_VALUES, "nullValue": "", "emptyValue": '""'})
    lines = out.select(F.concat(F.when(opens_file, header).otherwise(""), row).alias("value"))
    (lines.observe(seen, F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").option("lineSep", CSV_ROW_END).text(path))
    rows = int(seen.get["rows"])
    if rows == 0:
        out.limit(0).coalesce(1).write.mode("overwrite").options(header="true", lineSep=CSV_ROW_END).csv(path)
    return rows


def export_csv_file(df: DataFrame, path: str) -> int:
    """Write ``df`` as the one CSV file ``path``, in the format of :func:`export_csv`; returns rows written.

    ``df`` is computed in parallel and stored; one task then streams its rows
    into the file, which takes little memory but as long as one writer needs.
    The file replaces an earlier one of its name in a single step.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    work = hadoop.Path(f"{path}-{uuid.uuid4().hex}")
    rows = export_csv(df.checkpoint(), work.toString(), single_file=True)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    files = work.getFileSystem(conf)
    part, = [f.getPath() for f in files.listStatus(work) if f.getPath().getName().startswith("part-")]
    replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    target = files.makeQualified(hadoop.Path(path))
    hadoop.FileContext.getFileContext(target.toUri(), conf).rename(files.makeQualified(part), target, replace)
    files.delete(work, True)
    return rows


def read_csv_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an extract written by :func:`export_csv` back with its lower-case schema."""
    upper = StructType([f.__class__(f.name.upper(), f.dataType, f.nullable) for f in schema.fields])
    df = (spark.read.schema(upper).options(**CSV_VALUES, header="true", lineSep=CSV_ROW_END, multiLine="true",
                                           nullValue=_NO_VALUE, emptyValue="")
          .csv(path))
    return df.toDF(*[f.name for f in schema.fields])


def export_csv_by(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` as CSV with one folder for each value of ``column``, replacing ``path``.

    The rows of a value are in one file that has all columns and can be sent
    alone.  Rows without a value have a folder of their own.
    """
    (df.withColumn("_by", F.col(column)).repartition("_by").withColumnRenamed("_by", f"by_{column}")
     .write.mode("overwrite").partitionBy(f"by_{column}").options(**CSV_VALUES, header="true", nullValue="", emptyValue='""').csv(path))


def read_csv_by(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows written by :func:`export_csv_by`."""
    return spark.read.schema(schema).options(**CSV_VALUES, header="true", multiLine="true", nullValue=_NO_VALUE, emptyValue="",
                                             recursiveFileLookup="true").csv(path)


def read_if_present(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The parquet table at ``path``, or None where nothing has been written yet; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_dataset(df: DataFrame, root: str, name: str) -> str:
    """Replace the named dataset under ``root`` with ``df``; its schema is taken from ``df``."""
    path = os.path.join(root, name)
    df.write.mode("overwrite").parquet(path)
    return path


def read_dataset(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a named dataset written by :func:`write_dataset`."""
    return spark.read.parquet(os.path.join(root, name))


def replace_table(df: DataFrame, path: str) -> None:
    """Full refresh of a parquet table: the new rows replace the old ones, nothing accumulates."""
    df.write.mode("overwrite").parquet(path)
