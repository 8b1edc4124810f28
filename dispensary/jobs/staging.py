"""Full staging refresh with rejected rows and a run audit.

A run validates the six raw tables and writes, for each, the valid rows as
``stg_<table>`` (raw columns plus ``etl_load_date`` = ``as_of`` and
``etl_status`` = ``'VALID'``) and the other rows with their ``issues`` as
``rejected_<table>``, all under ``<target>/runs/<run_id>/``.  Only when all
twelve tables are written does the run append its six count rows to
``<target>/audit``.  Readers take the latest audited run, so they never see
a half-written run or a mix of two runs, and a rerun after a stop simply
writes a new complete run; nothing is appended to a staging table.

Per table only what was shuffled to find repeated keys is persisted between
the two writes: the rows of those keys and a small bitmap.  All other rows are
scanned for each write.  The counts are observed while writing, so nothing but
counts reaches the driver.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from dispensary.operators import validators
from dispensary.operators.rules import kept_frames, repair_issues
from dispensary.schemas import RAW_TABLES
from dispensary.sources.files import read_if_present

COUNTS_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("extracted", LongType(), False),
    StructField("valid", LongType(), False),
    StructField("rejected", LongType(), False),
])
# Status of staged rows that were repaired; the others are VALID.
REPAIRED = "REPAIRED"

AUDIT_SCHEMA = StructType([
    StructField("run_id", StringType(), False),
    *COUNTS_SCHEMA.fields,
    StructField("started_at", TimestampNTZType(), False),
    StructField("finished_at", TimestampNTZType(), False),
])


def utc_now() -> datetime:
    """The current UTC wall-clock time without a zone."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def new_run_id() -> str:
    """A sortable, unique run id: UTC start time plus a random suffix."""
    return utc_now().strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def run_folder(target: str, run_id: str) -> str:
    return os.path.join(target, "runs", run_id)


def audit_path(target: str) -> str:
    return os.path.join(target, "audit")


def _count(obs: Observation, name: str = "rows") -> int:
    return int(obs.get[name])


def stage_table(raw: DataFrame, table: str, folder: str, as_of=None, repair: bool = False,
                repaired: dict[str, int] | None = None) -> tuple[int, int]:
    """Validate one raw table and write its staged and rejected rows; returns (valid, rejected).

    With ``repair``, rows whose only faults are the case or outer white space
    of listed values are staged with the accepted values and the status ``REPAIRED``.
    ``repaired`` receives their number under the table's name.
    """
    spec = validators.SPECS[table]
    with kept_frames() as keep:
        annotated = validators.validate(raw, spec, as_of, keep=keep).withColumn("repaired", F.lit(False))
        if repair:
            annotated = repair_issues(annotated, spec.rules(as_of))
        valid_seen, rejected_seen = Observation(), Observation()
        staged = validators.with_load_columns(annotated.where(F.size("issues") == 0).drop("issues"), as_of)
        staged = staged.withColumn("etl_status", F.when(F.col("repaired"), REPAIRED).otherwise(F.col("etl_status"))).drop("repaired")
        (staged.observe(valid_seen, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("etl_status") == REPAIRED).alias("repaired"))
         .write.mode("overwrite").parquet(os.path.join(folder, f"stg_{table}")))
        (annotated.where(F.size("issues") > 0).drop("repaired").observe(rejected_seen, F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").parquet(os.path.join(folder, f"rejected_{table}")))
        if repaired is not None:
            repaired[table] = _count(valid_seen, "repaired")
        return _count(valid_seen), _count(rejected_seen)


def append_run_audit(spark: SparkSession, counts: DataFrame, target: str, run_id: str,
                     started_at: datetime, finished_at: datetime) -> DataFrame:
    """Append one audit row per table of a finished run; earlier rows are never rewritten.

    A run already in the history is not appended again, so retrying the end
    of a run leaves one set of rows.
    """
    if _audited(spark, target, run_id):
        return read_audit(spark, target)
    rows = counts.select(
        F.lit(run_id).alias("run_id"), "table_name", "extracted", "valid", "rejected",
        F.lit(started_at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(TimestampNTZType()).alias("started_at"),
        F.lit(finished_at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(TimestampNTZType()).alias("finished_at"))
    rows.write.mode("append").parquet(audit_path(target))
    return read_audit(spark, target)


def read_audit(spark: SparkSession, target: str) -> DataFrame:
    """The audit history of all finished runs."""
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit_path(target))


def refresh_staging(spark: SparkSession, raw: Mapping[str, DataFrame] | Callable[[str], DataFrame],
                    target: str, as_of=None, run_id: str | None = None, repair: bool = False,
                    repaired: dict[str, int] | None = None) -> DataFrame:
    """Validate and stage the six raw tables under a new run; returns the per-table counts.

    ``repair`` and ``repaired`` as in :func:`stage_table`.

    ``raw`` maps each raw table name to its DataFrame (or loads it by name).
    The run becomes visible to readers when its audit rows are appended,
    which is the last step.  A finished run never changes: asked for its
    ``run_id`` again, the job writes nothing and returns that run's counts.
    """
    run_id = run_id or new_run_id()
    if _audited(spark, target, run_id):
        return read_audit(spark, target).where(F.col("run_id") == run_id).select(*COUNTS_SCHEMA.names)
    started = utc_now()
    counts = stage_tables(spark, raw, run_folder(target, run_id), as_of, repair, repaired)
    append_run_audit(spark, counts, target, run_id, started, utc_now())
    return counts


def stage_tables(spark: SparkSession, raw: Mapping[str, DataFrame] | Callable[[str], DataFrame], folder: str,
                 as_of=None, repair: bool = False, repaired: dict[str, int] | None = None) -> DataFrame:
    """Write the staged and rejected rows of the six raw tables under ``folder``; returns the per-table counts."""
    load = raw.__getitem__ if isinstance(raw, Mapping) else raw

    def stage(table: str) -> tuple[str, int, int, int]:
        valid, rejected = stage_table(load(table), table, folder, as_of, repair, repaired)
        return table, valid + rejected, valid, rejected

    # The six tables are independent; their jobs are submitted concurrently.
    with ThreadPoolExecutor(max_workers=len(RAW_TABLES)) as pool:
        rows = list(pool.map(stage, RAW_TABLES))
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def repair_rejected_rows(spark: SparkSession, raw: Mapping[str, DataFrame] | Callable[[str], DataFrame],
                         target: str, as_of=None, run_id: str | None = None) -> DataFrame:
    """Stage the raw tables with repairs as a new run; returns what became of the rejected rows per table.

    Recovered rows are in the run's staged tables and all others remain in its
    rejected ones.  Readers see the run once all of it is written.
    """
    run_id = run_id or new_run_id()
    repaired: dict[str, int] = {}
    counts = refresh_staging(spark, raw, target, as_of, run_id, repair=True, repaired=repaired)
    if repaired:
        recovered = spark.createDataFrame(list(repaired.items()), "table_name string, recovered_rows long")
    else:  # The run had finished before, so nothing was written and counted now.
        staged = [read_staged(spark, target, t, run_id).where(F.col("etl_status") == REPAIRED).select(F.lit(t).alias("table_name"))
                  for t in RAW_TABLES]
        recovered = reduce(DataFrame.unionByName, staged).groupBy("table_name").agg(F.count(F.lit(1)).alias("recovered_rows"))
    found = F.coalesce("recovered_rows", F.lit(0))
    return counts.join(recovered, "table_name", "left").select(
        "table_name", (F.col("rejected") + found).alias("rejected_rows"), found.alias("recovered_rows"),
        F.col("rejected").alias("still_rejected_rows"))


def _audited(spark: SparkSession, target: str, run_id: str) -> bool:
    audit = read_if_present(spark, audit_path(target), AUDIT_SCHEMA)
    return audit is not None and not audit.where(F.col("run_id") == run_id).isEmpty()


def latest_run(spark: SparkSession, target: str) -> str | None:
    """Id of the most recently finished run, or None before the first one."""
    audit = read_if_present(spark, audit_path(target), AUDIT_SCHEMA)
    if audit is None:
        return None
    latest = audit.orderBy(F.col("finished_at").desc(), F.col("run_id").desc()).limit(1).collect()
    return latest[0]["run_id"] if latest else None


def read_staged(spark: SparkSession, target: str, table: str, run_id: str | None = None) -> DataFrame:
    """``stg_<table>`` of the given run, by default the latest finished one."""
    run_id = run_id or latest_run(spark, target)
    if run_id is None:
        raise FileNotFoundError(f"no finished staging run under {target}")
    return spark.read.parquet(os.path.join(run_folder(target, run_id), f"stg_{table}"))


def read_rejected(spark: SparkSession, target: str, table: str, run_id: str | None = None) -> DataFrame:
    """``rejected_<table>`` of the given run, by default the latest finished one."""
    run_id = run_id or latest_run(spark, target)
    if run_id is None:
        raise FileNotFoundError(f"no finished staging run under {target}")
    return spark.read.parquet(os.path.join(run_folder(target, run_id), f"rejected_{table}"))


# Reference SQL (DuckDB): the counts a run returns, one row per raw table.
def _counts_sql() -> str:
    from dispensary.plans.quality import VALIDATION_COUNTS_SQL

    return f"SELECT * FROM ({VALIDATION_COUNTS_SQL}) WHERE table_name <> 'TOTAL'"


STAGING_COUNTS_SQL = _counts_sql()


def _repairs_sql() -> str:
    from dispensary import schemas
    from dispensary.operators.validation_sql import VALIDATE_SQL

    listed = {"STATE": schemas.STATES, "REGION": schemas.REGIONS, "GENDER": schemas.GENDERS, "INSURANCE": schemas.INSURERS,
              "PAYMENT": schemas.PAYMENTS, "STATUS": schemas.STATUSES}
    meant = ", ".join(f"'INVALID_{code}:{value.lower()}'" for code, values in listed.items() for value in values)
    value = "trim(substr(i, strpos(i, ':') + 1), ' ' || chr(9) || chr(10) || chr(13))"
    plain = f"split_part(i, ':', 1) || ':' || translate({value}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return "\nUNION ALL ".join(f"""
SELECT '{table}' AS table_name, count(*) AS rejected_rows, count(*) FILTER (WHERE remaining = 0) AS recovered_rows,
       count(*) FILTER (WHERE remaining > 0) AS still_rejected_rows
FROM (SELECT len(list_filter(issues, lambda i: {plain} NOT IN ({meant}))) AS remaining
      FROM ({sql}) WHERE len(issues) > 0)""" for table, sql in VALIDATE_SQL.items())


# Reference SQL (DuckDB): rejected rows and those left without issues once listed values are read leniently.
REPAIRED_ROWS_SQL = _repairs_sql()
