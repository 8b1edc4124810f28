"""Streaming upsert of arriving inventory rows into the current-inventory table.

Each micro-batch is validated on its own; rows whose only issue, if any, is
a repeated id are merged into the current-inventory table (see
``jobs.inventory``), which rewrites only the buckets they fall in.  The table
remembers the batches it has merged, so a restart neither loses nor doubles a
merge, and the final table does not depend on how the stream was split.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from dispensary.jobs.inventory import merge_current_inventory
from dispensary.operators import validators
from dispensary.streaming.staging import read_table_stream


def start_inventory_merge_stream(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                                 as_of: datetime | str | None = None, available_now: bool = True,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start merging the inventory stream into the table at ``root``; resumes from ``checkpoint``."""
    def merge_batch(batch, batch_id):
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        rows = validators.passing_rows(batch, validators.INVENTORY, as_of)
        merge_current_inventory(spark, rows, root, source=f"{stream}/{batch_id}")

    stream = read_table_stream(spark, source_dir, "inventory_levels", max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
