"""The current-inventory table: an upsert keyed by ``inventory_id``, latest snapshot winning.

The table is dealt into ``BUCKETS`` buckets by a hash of the id.  A merge reads
and rewrites only the buckets its rows fall in, under
``<root>/version=<n>/bucket=<b>``, and then adds one row per bucket to the
commit log ``<root>/commits``; readers take the highest committed version of
each bucket, so they never see half a merge.  The latest-snapshot rule
(``plans.inventory.latest_per_inventory_id``) is a total order applied by
``min``, so merging the same rows again, or batches in any order, yields the
same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.plans.inventory import latest_per_inventory_id
from dispensary.schemas import INVENTORY
from dispensary.sources.files import read_if_present

COMMIT = "version long, bucket int, source string"
# Fixed for the life of a table.  A power of two shares factors with the usual
# numbers of shuffle partitions, which hash alike, so a task writes few buckets.
BUCKETS = 64


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    return read_if_present(spark, os.path.join(root, "commits"), COMMIT)


def committed_version(spark: SparkSession, root: str) -> int | None:
    """The highest committed version, or None."""
    commits = _commits(spark, root)
    return None if commits is None else commits.agg(F.max("version")).collect()[0][0]


def read_current_inventory(spark: SparkSession, root: str, buckets: set[int] | None = None) -> DataFrame | None:
    """The committed current-inventory table, or only some of its buckets; None if there are none."""
    commits = _commits(spark, root)
    if commits is None:
        return None
    latest = commits.where("bucket is not null").groupBy("bucket").agg(F.max("version").alias("version")).collect()
    paths = [os.path.join(root, f"version={r['version']}", f"bucket={r['bucket']}") for r in latest
             if buckets is None or r["bucket"] in buckets]
    return spark.read.schema(INVENTORY).parquet(*paths) if paths else None


def merge_current_inventory(spark: SparkSession, updates: DataFrame, root: str, source: str | None = None) -> DataFrame:
    """Upsert ``updates`` (inventory rows) into the table at ``root``; returns the whole table.

    ``source`` names the updates, such as one batch of a stream.  Updates of a
    name that is committed already (a replayed batch) are not merged again.
    A version that was written but not committed is overwritten.
    """
    commits = _commits(spark, root)
    if source is None or commits is None or commits.where(F.col("source") == source).isEmpty():
        latest = committed_version(spark, root)
        version = 0 if latest is None else latest + 1
        bucket = F.pmod(F.hash("inventory_id"), F.lit(BUCKETS))
        rows = updates.select(*INVENTORY.fieldNames())
        touched = {r[0] for r in rows.select(bucket).distinct().collect()}
        base = read_current_inventory(spark, root, touched)
        merged = latest_per_inventory_id(rows if base is None else base.unionByName(rows))
        (merged.withColumn("bucket", bucket).write.mode("overwrite").partitionBy("bucket")
         .parquet(os.path.join(root, f"version={version}")))
        # Updates without rows leave a commit without a bucket, so that their name is known.
        done = [(version, b, source) for b in sorted(touched)] or [(version, None, source)]
        spark.createDataFrame(done, COMMIT).coalesce(1).write.mode("append").parquet(os.path.join(root, "commits"))
    table = read_current_inventory(spark, root)
    return spark.createDataFrame([], INVENTORY) if table is None else table
