"""Session settings and the shared work folder.

Every entry point calls :func:`configure` first: the transforms depend on UTC
timestamps, on last-key-wins JSON objects and on dynamic partition overwrite
for replay-safe appends.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SETTINGS = {
    # All instants are UTC; day and hour boundaries are UTC boundaries.
    "spark.sql.session.timeZone": "UTC",
    # A JSON object that repeats a key keeps the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # insertInto(overwrite=True) replaces only the partitions it writes.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Tables hold a copy of all rows per run: zstd takes less space for them than the default.
    "spark.sql.parquet.compression.codec": "zstd",
    # Python functions get rows in batches.  Whole texts are long, so a batch ends after some megabytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Deduplication keeps many ids: streaming state goes to disk, not to the executors' heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library relies on and return the session."""
    for key, value in SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session without one gets its own."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables, topic folders "
            "or stream checkpoints need a folder every executor can reach"
        )
    # A single-machine session: its own temporary folder is visible to all tasks.
    root = tempfile.mkdtemp(prefix="eventpipe-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one job run under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/eventpipe/{label}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, label: str) -> str:
    """A new, unique catalog database name for one job run."""
    return f"{label}_{uuid.uuid4().hex[:12]}"
