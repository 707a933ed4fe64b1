"""Topic folders: the message bus as a folder of Parquet files.

A topic folder holds at least a ``value BINARY`` column (the payload bytes)
and may carry delivery columns such as ``message_id`` and ``publish_time``.
Writers only ever add new files, so a streaming reader sees each payload
once.  Give a folder one kind of writer: once a streaming file sink has
written there, readers follow its commit log and skip files added by batch
appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventpipe.functions.text import utf8_bytes
from eventpipe.schemas import TOPIC


def payload_column(df: DataFrame, value: str) -> F.Column:
    dtype = df.schema[value].dataType.simpleString()
    return F.col(value) if dtype == "binary" else utf8_bytes(F.col(value))


def publish(df: DataFrame, folder: str, value: str = "value", keep: tuple[str, ...] = (), mode: str = "append") -> None:
    """Append payloads to a topic folder, or replace it with ``mode="overwrite"``; text is encoded as UTF-8 bytes."""
    df.select(*keep, payload_column(df, value).alias("value")).write.mode(mode).parquet(folder)


def publish_by_day(df: DataFrame, folder: str, staging: str, time: str = "publish_time") -> None:
    """Append payloads one UTC day of ``time`` after the other, each day as many files.

    A stream reads files in the order in which they were written, so it then
    gets the days in order.  ``staging`` is a new folder for the rows by day.
    """
    rows = df.select(F.to_date(time).alias("day"), time, "value").repartitionByRange(time)
    rows.write.partitionBy("day").parquet(staging)
    rows = df.sparkSession.read.schema(rows.schema).parquet(staging)
    for (day,) in rows.select("day").distinct().orderBy("day").collect():
        publish(rows.where(F.col("day").eqNullSafe(F.lit(day).cast("date"))), folder)


def publish_stream(
    df: DataFrame,
    folder: str,
    checkpoint: str,
    value: str = "value",
    keep: tuple[str, ...] = (),
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Publish a stream through Spark's checkpointed file sink (exactly once)."""
    writer = (
        df.select(*keep, payload_column(df, value).alias("value"))
        .writeStream.format("parquet")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_topic(spark: SparkSession, folder: str, schema: StructType = TOPIC) -> DataFrame:
    """Batch read of a topic folder."""
    return spark.read.schema(schema).parquet(folder)


def subscribe(
    spark: SparkSession,
    folder: str,
    schema: StructType = TOPIC,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read a topic folder as a stream of new files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(folder)
