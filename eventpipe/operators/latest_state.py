"""A keyed latest-state table of message names, merged batch by batch.

Parquet tables have no MERGE, so the state table is partitioned into hash
buckets of the name and a merge rewrites only the buckets the batch touches
(dynamic partition overwrite).  The merge rule is a max over
``(timestamp is not null, timestamp, number_int, number_float)``: newest
event time wins, a null time never replaces a non-null one, and equal times
are settled by the numbers so merging the same batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe.session import ensure_checkpoint_dir

STATE_BUCKETS = 64
STATE_COLUMNS = ("message", "number_int", "number_float", "timestamp")


def create_state_table(spark: SparkSession, table: str, location: str) -> str:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (message string, number_int bigint, number_float double, "
        f"`timestamp` timestamp, _bucket int) USING parquet PARTITIONED BY (_bucket) LOCATION '{location}'"
    )
    return table


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("message"), F.lit(buckets)).cast("int")


def _order():
    return F.struct(F.col("timestamp").isNotNull(), "timestamp", "number_int", "number_float")


def latest_rows(rows: DataFrame) -> DataFrame:
    """Reduce rows to one per non-null name by the merge rule (combined map-side)."""
    best = F.max_by(F.struct(*STATE_COLUMNS[1:]), _order())
    return (
        rows.where(F.col("message").isNotNull())
        .groupBy("message")
        .agg(best.alias("b"))
        .select("message", "b.number_int", "b.number_float", "b.timestamp")
    )


def _require_dynamic_overwrite(spark: SparkSession) -> None:
    if spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static").lower() != "dynamic":
        raise RuntimeError(
            "merging needs spark.sql.sources.partitionOverwriteMode=dynamic (call eventpipe.configure); "
            "in static mode an overwrite would delete the buckets that a batch leaves alone"
        )


def merge_latest(batch: DataFrame, table: str, buckets: int = STATE_BUCKETS) -> None:
    """Merge one batch of message rows into the state table."""
    spark = batch.sparkSession
    _require_dynamic_overwrite(spark)
    ensure_checkpoint_dir(spark)
    incoming = latest_rows(batch.select(*STATE_COLUMNS)).withColumn("_bucket", _bucket(buckets))
    touched = incoming.select("_bucket").distinct()
    # At most ``buckets`` rows: a proven bound, so the broadcast is safe.
    stored = spark.table(table).join(F.broadcast(touched), "_bucket")
    merged = (
        latest_rows(stored.select(*STATE_COLUMNS).unionByName(incoming.select(*STATE_COLUMNS)))
        .withColumn("_bucket", _bucket(buckets))
    )
    # The merge reads the table it overwrites: cut the lineage with a reliable
    # checkpoint in spark.checkpoint.dir before writing.
    merged.checkpoint(eager=True).select(*STATE_COLUMNS, "_bucket").write.insertInto(table, overwrite=True)


def read_state(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*STATE_COLUMNS)
