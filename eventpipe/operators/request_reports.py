"""Reports over landed requests, built on the request gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventpipe.operators.message_reports import utc_day
from eventpipe.operators.requests import ACCEPTED, archive_rows, gate

MICROS_PER_SECOND = 1_000_000


def raw_archive_rows(requests: DataFrame) -> DataFrame:
    """``(request_id, timestamp, raw)`` for every accepted request."""
    return archive_rows(gate(requests), keep=("request_id",))


def content_type_status(requests: DataFrame) -> DataFrame:
    """Requests per content type as sent (null its own group) and status."""
    return gate(requests).groupBy("content_type", "status").agg(F.count(F.lit(1)).alias("requests"))


def rejected_requests_daily(requests: DataFrame) -> DataFrame:
    """Rejected requests (500, 415) per UTC day, status and method as sent."""
    return (
        gate(requests)
        .where(F.col("status") != ACCEPTED)
        .groupBy(utc_day(F.col("received_at")).alias("day"), "status", "method")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def request_throughput_minute(requests: DataFrame) -> DataFrame:
    """Received, accepted and rejected requests per UTC minute with traffic."""
    return (
        gate(requests)
        .groupBy(F.date_trunc("minute", F.col("received_at")).alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("received"),
            F.count_if(F.col("status") == ACCEPTED).alias("accepted"),
            F.count_if(F.col("status") != ACCEPTED).alias("rejected"),
        )
    )


def retried_requests(requests: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Accepted requests repeating the body of an accepted request at most ``window_seconds`` earlier.

    The match is the immediately preceding accepted request with the same
    body in (received_at, request_id) order.  A body that every client sends
    stays spread over tasks: requests are ordered within one second of one
    body, and the first of a second finds its predecessor in a summary with one
    row per body and second, which is combined before it is shuffled.  Bodies
    travel as their SHA-256.
    """
    accepted = gate(requests).where(F.col("status") == ACCEPTED).select(
        "request_id",
        "received_at",
        F.sha2(F.col("body").cast("binary"), 256).alias("body"),
        F.date_trunc("second", "received_at").alias("second"),
    )
    this = F.struct("received_at", "request_id")
    latest = accepted.groupBy("body", "second").agg(F.max(this).alias("last"))
    earlier = F.lag("last").over(Window.partitionBy("body").orderBy("second"))
    before = latest.select("body", "second", earlier.alias("before"))
    inside = Window.partitionBy("body", "second").orderBy("received_at", "request_id")
    # The summary can be as long as the requests, but Spark takes it for short enough to send it to every task.
    ordered = accepted.withColumn("previous", F.lag(this).over(inside)).join(before.hint("merge"), ["body", "second"])
    previous = F.coalesce("previous", "before")
    gap = (F.unix_micros("received_at") - F.unix_micros(previous["received_at"])) / F.lit(float(MICROS_PER_SECOND))
    return (
        ordered.select("request_id", previous["request_id"].alias("previous_request_id"), gap.alias("gap_seconds"))
        .where(F.col("gap_seconds") <= F.lit(float(window_seconds)))
    )
