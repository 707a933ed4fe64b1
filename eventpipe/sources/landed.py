"""Landed input tables, one Parquet dataset per table under a folder.

Tables are read with their declared schemas, never inferred, so a changed
file cannot silently change a job's types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventpipe.schemas import LANDED


def landed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of a landed table by name (``requests``, ``topic_messages``, ...)."""
    return spark.read.schema(LANDED[name]).parquet(landed_path(folder, name))


def stream_landed(spark: SparkSession, folder: str, name: str, batch_bytes: int = 10 << 30) -> DataFrame:
    """A landed table as a stream of its own files, about ``batch_bytes`` in each micro-batch.

    A stream source lists a folder, so for a table stored as one bare file the
    folder around it is read and all other files are left out by name.
    """
    reader = spark.readStream.schema(LANDED[name]).option("maxBytesPerTrigger", batch_bytes)
    path = spark._jvm.org.apache.hadoop.fs.Path(landed_path(folder, name))
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(landed_path(folder, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
