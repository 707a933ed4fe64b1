"""Stream reports over topic deliveries and the parse outcome.

Counts that must equal the whole-table answer (no row dropped as late) keep
one state row per hour, day or error code, a bound set by the time span or
the code list, not by the data volume, and are emitted in complete mode.
Event-time windows use a watermark and drop later arrivals by design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpipe.operators.records import classify, valid_rows
from eventpipe.operators.sketches import DISTINCT_RSD


def dedup_deliveries(stream: DataFrame, retention: str | None = None) -> DataFrame:
    """Drop redelivered copies: the first row of each ``message_id`` passes.

    Without ``retention`` every id is remembered, so no id can pass twice
    whatever the delivery order; state grows with distinct ids and is
    spread over the state store by hash of the id.  With a ``retention``
    such as ``"2 days"``, copies share ``publish_time``, so state is kept per
    (id, publish time) and evicted once the watermark passes; rows older than
    the watermark are then dropped, so choose it above the worst delivery
    disorder.
    """
    if retention is None:
        return stream.dropDuplicates(["message_id"])
    return stream.withWatermark("publish_time", retention).dropDuplicates(["message_id", "publish_time"])


def window_counts(stream: DataFrame) -> DataFrame:
    """Deliveries and failed deliveries per UTC publish hour."""
    outcome = classify(stream).select("publish_time", "error_code")
    return (
        outcome.groupBy(F.window("publish_time", "1 hour").start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("deliveries"), F.count_if(F.col("error_code").isNotNull()).alias("errors"))
    )


def error_counts(stream: DataFrame) -> DataFrame:
    """Running count of failed deliveries per error code."""
    return (
        classify(stream)
        .where(F.col("error_code").isNotNull())
        .groupBy("error_code")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def event_time_windows(stream: DataFrame, lateness: str = "8 days") -> DataFrame:
    """Good messages per event-time hour; a window closes once the watermark passes its end.

    Messages without an event time cannot be placed in a window and are not
    counted; rows later than the watermark are dropped.  Events may be six days
    older than their arrival, and messages of one day arrive in any order.
    """
    rows = valid_rows(classify(stream)).where(F.col("timestamp").isNotNull())
    return (
        rows.withWatermark("timestamp", lateness)
        .groupBy(F.window("timestamp", "1 hour"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "messages")
    )


def approx_distinct_payloads(stream: DataFrame) -> DataFrame:
    """Estimated distinct payload byte strings per UTC publish day (HyperLogLog++ state)."""
    return stream.groupBy(F.to_date("publish_time").alias("day")).agg(
        F.approx_count_distinct("value", DISTINCT_RSD).alias("approx_payloads")
    )
