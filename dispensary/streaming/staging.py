"""Continuous staging of arriving raw rows with Structured Streaming.

A file stream of one raw table is validated micro-batch by micro-batch in
``foreachBatch``.  Within a batch the table's validator applies as in batch
staging; across batches, a key seen in an earlier batch makes every later
row with that key a duplicate.  Seen keys are remembered as a keys table
written per batch.

Exactly once: every output of batch ``b`` (staged rows, quarantined rows,
the batch's keys and its monthly totals) is written to its own ``batch=b``
folder with overwrite, and batch ``b`` only reads keys of batches below
``b`` (from a compacted table per finished epoch of batches plus the
per-batch folders of the current epoch).  When a restarted query replays a batch from its checkpoint it
rewrites the same folders with the same rows, so nothing is lost or
doubled.  Late rows (old event times) are staged like any other; no
watermark drops them.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dispensary.operators import validators
from dispensary.operators.rules import Keep, as_is, kept_frames
from dispensary.plans.sales import monthly_sales
from dispensary.schemas import RAW_SCHEMAS
from dispensary.sources.files import read_if_present

STAGED = "staged"
QUARANTINE = "quarantine"
SEEN_KEYS = "seen_keys"
SEEN_KEYS_COMPACTED = "seen_keys_compacted"
MONTHLY = "monthly_totals"

# Micro-batches per epoch of the seen-keys table.  The keys of each finished
# epoch are folded into one sorted compacted table, so a batch reads that
# table plus at most one epoch of per-batch folders, however long the stream
# has run.
KEYS_EPOCH = 100


def read_table_stream(spark: SparkSession, source_dir: str, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``<source_dir>/<table>*.parquet``, files or folders of part files, with the declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(source_dir, f"{table}*.parquet"))


def _batch_path(root: str, name: str, batch_id: int) -> str:
    return os.path.join(root, name, f"batch={batch_id}")


def _keys_path(root: str, batch_id: int, epoch: int) -> str:
    return os.path.join(root, SEEN_KEYS, f"epoch={batch_id // epoch}", f"batch={batch_id}")


def _compacted_path(root: str, upto: int) -> str:
    return os.path.join(root, SEEN_KEYS_COMPACTED, f"upto={upto}")


def _compacted_marker(root: str, upto: int) -> str:
    return os.path.join(root, SEEN_KEYS_COMPACTED + "_done", f"upto={upto}")


def _compacted_keys(spark: SparkSession, root: str, key: str, upto: int, epoch: int) -> DataFrame | None:
    """Every key of batches below ``upto`` (a multiple of ``epoch``), compacting on first use.

    The compacted table for ``upto`` is built from the one before it and the
    per-batch folders of the epoch in between; it depends only on batches
    below ``upto``, so building it again after a restart gives the same rows.
    """
    if upto == 0:
        return None
    schema = f"{key} string"
    # The marker is written after the compacted table, so a table cut short by
    # a crash is never used: it is rebuilt instead.
    if read_if_present(spark, _compacted_marker(root, upto), "upto long") is not None:
        return spark.read.schema(schema).parquet(_compacted_path(root, upto))
    parts = [_compacted_keys(spark, root, key, upto - epoch, epoch),
             read_if_present(spark, os.path.join(root, SEEN_KEYS, f"epoch={(upto - epoch) // epoch}"), schema)]
    parts = [p.select(key) for p in parts if p is not None]
    if not parts:
        return None
    keys = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    (keys.distinct().repartitionByRange(key).sortWithinPartitions(key)
     .write.mode("overwrite").parquet(_compacted_path(root, upto)))
    spark.createDataFrame([(upto,)], "upto long").write.mode("overwrite").parquet(_compacted_marker(root, upto))
    return spark.read.schema(schema).parquet(_compacted_path(root, upto))


def _seen_keys(spark: SparkSession, root: str, key: str, batch_id: int, epoch: int) -> DataFrame | None:
    """Keys of all batches before ``batch_id``: the compacted table plus this epoch's batches."""
    start = batch_id - batch_id % epoch
    parts = [_compacted_keys(spark, root, key, start, epoch)]
    current = read_if_present(spark, os.path.join(root, SEEN_KEYS, f"epoch={batch_id // epoch}"),
                            f"{key} string, batch int")
    if current is not None:
        parts.append(current.where(F.col("batch") < batch_id).select(key))
    parts = [p for p in parts if p is not None]
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def annotate_stream_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str, root: str,
                          as_of=None, keys_epoch: int = KEYS_EPOCH, keep: Keep = as_is) -> DataFrame:
    """The batch with its ``issues``; keys seen in earlier batches are duplicates too.

    ``keep`` as in :func:`~dispensary.operators.rules.flag_repeated_keys`.
    """
    spec = validators.SPECS[table]
    annotated = validators.validate(batch, spec, as_of, keep=keep)
    seen = _seen_keys(spark, root, spec.key, batch_id, keys_epoch)
    if seen is None:
        return annotated
    # Only earlier keys inside this batch's key range can match.  The range
    # filter reaches the Parquet reader, whose row-group statistics skip the
    # rest of the (sorted) key files; for ids that grow over time that is
    # nearly all of the history.
    bounds = batch.agg(F.min(spec.key).alias("lo"), F.max(spec.key).alias("hi"),
                       F.count_if(F.col(spec.key).isNull()).alias("nulls")).first()
    in_range = F.lit(False)
    if bounds["lo"] is not None:
        in_range = F.col(spec.key).between(bounds["lo"], bounds["hi"])
    if bounds["nulls"]:
        in_range = in_range | F.col(spec.key).isNull()
    seen = seen.where(in_range).select(F.col(spec.key).alias("_seen_key"))
    # Keys alone meet the history; the rows then meet only those that came again.
    again = keep(seen.join(batch.select(spec.key), F.col("_seen_key").eqNullSafe(F.col(spec.key)), "left_semi")
                 .distinct().withColumn("_again", F.lit(True)))
    dup = F.lit(spec.duplicate_code)
    return (annotated.join(again, F.col(spec.key).eqNullSafe(F.col("_seen_key")), "left")
            .withColumn("issues", F.when(F.col("_again") & ~F.array_contains("issues", dup), F.concat(F.array(dup), F.col("issues")))
                        .otherwise(F.col("issues")))
            .drop("_seen_key", "_again"))


def stage_stream_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str, root: str,
                       as_of=None, with_monthly: bool = False, keys_epoch: int = KEYS_EPOCH) -> None:
    """Validate one micro-batch and write its staged, quarantined and key outputs (idempotent).

    The keys are taken from the rows just written that aren't duplicates: each
    key new to the stream has one such row, so they need no further shuffle.
    """
    spec = validators.SPECS[table]
    with kept_frames() as keep:
        annotated = annotate_stream_batch(spark, batch, batch_id, table, root, as_of, keys_epoch, keep)
        staged = validators.with_load_columns(annotated.where(F.size("issues") == 0).drop("issues"), as_of)
        staged.write.mode("overwrite").parquet(_batch_path(root, STAGED, batch_id))
        annotated.where(F.size("issues") > 0).write.mode("overwrite").parquet(
            _batch_path(root, QUARANTINE, batch_id))
    written = spark.read.schema(staged.schema).parquet(_batch_path(root, STAGED, batch_id))
    if with_monthly:
        monthly_sales(written).write.mode("overwrite").parquet(_batch_path(root, MONTHLY, batch_id))
    quarantined = spark.read.schema(annotated.schema).parquet(_batch_path(root, QUARANTINE, batch_id))
    new_keys = written.select(spec.key).unionByName(
        quarantined.where(~F.array_contains("issues", spec.duplicate_code)).select(spec.key))
    new_keys.sortWithinPartitions(spec.key).write.mode("overwrite").parquet(_keys_path(root, batch_id, keys_epoch))


def start_staging_stream(spark: SparkSession, source_dir: str, table: str, root: str, checkpoint: str,
                         as_of: datetime | str | None = None, available_now: bool = True,
                         max_files_per_trigger: int | None = None, with_monthly: bool = False,
                         keys_epoch: int = KEYS_EPOCH) -> StreamingQuery:
    """Start staging ``table`` continuously into ``root``; the query resumes from ``checkpoint``."""
    stream = read_table_stream(spark, source_dir, table, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: stage_stream_batch(spark, batch, batch_id, table, root, as_of, with_monthly,
                                                   keys_epoch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_staged(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Every staged row written so far, with the staging columns."""
    schema = validators.SPECS[table].schema
    cols = schema.fieldNames() + ["etl_load_date", "etl_status"]
    return spark.read.parquet(os.path.join(root, STAGED)).select(*cols)


def read_stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every quarantined row written so far, with its issues."""
    return spark.read.parquet(os.path.join(root, QUARANTINE)).drop("batch")


def read_stream_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Current monthly totals: the per-batch totals summed per month."""
    deltas = spark.read.parquet(os.path.join(root, MONTHLY))
    return (deltas.groupBy("sale_month")
            .agg(F.sum("total_transactions").cast("long").alias("total_transactions"),
                 F.sum("monthly_revenue").cast("decimal(20,2)").alias("monthly_revenue"))
            .orderBy(F.col("sale_month").asc_nulls_last()))



def _staged_rows_sql(table: str) -> str:
    from dispensary.operators.validation_sql import STAGED_VIEWS_SQL

    return (f"WITH {STAGED_VIEWS_SQL} SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS etl_load_date, "
            f"'VALID' AS etl_status FROM stg_{table}")


# Reference SQL (DuckDB): read as one batch, a staging stream ends with the
# valid rows of the table plus the load columns.
STAGED_SALES_STREAM_SQL = _staged_rows_sql("sales_transactions")
STAGED_PRESCRIPTIONS_STREAM_SQL = _staged_rows_sql("prescription_fills")
