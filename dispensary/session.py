"""Session settings the library relies on, and the shared checkpoint folder.

Times are zone-less (``timestamp_ntz``), so the session time zone only
matters when text is parsed; UTC keeps that stable.  Adaptive execution
coalesces small shuffles, turns joins with a small runtime side into
broadcasts and splits skewed join partitions.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings applied by build_session; any of them can be overridden.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files once their DataFrames are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "dispensary",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and outputs whose
    location the caller did not give under this folder, which on a cluster
    is on storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
        # A single-machine session may use a fresh local folder instead.
        root = tempfile.mkdtemp(prefix="dispensary-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), purpose, uuid.uuid4().hex)
