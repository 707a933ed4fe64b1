"""Bounded-memory estimates: distinct counts, quantiles and heavy hitters.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
(Greenwald-Khanna) keep a fixed-size sketch per group and merge sketches
across tasks, so memory does not grow with the data and a hot group is
combined map-side like any other.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpipe.operators.message_reports import finite, utc_day

# Relative standard deviation of the distinct-count sketches (1%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_messages_daily(messages: DataFrame) -> DataFrame:
    """Estimated distinct names per UTC event day (HyperLogLog++, 1% RSD)."""
    return (
        messages.where(F.col("message").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(utc_day(F.col("timestamp")).alias("day"))
        .agg(F.approx_count_distinct("message", DISTINCT_RSD).alias("approx_names"))
    )


def approx_float_percentiles(messages: DataFrame) -> DataFrame:
    """Daily p50, p95 and p99 of finite ``number_float``; each is a value from the day's data."""
    x = F.col("number_float")
    q = F.percentile_approx(x, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        messages.where(F.col("timestamp").isNotNull() & finite(x))
        .groupBy(utc_day(F.col("timestamp")).alias("day"))
        .agg(q.alias("q"))
        .select("day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def heavy_names(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Names holding at least ``share`` of the non-null-name rows, with their estimated row counts.

    One pass with one sketch of fixed size per task.  It tracks ``100 / share``
    names, which keeps every count within ``share / 25`` of all rows and never
    below the exact one.  So no name that holds ``share`` is missing, and none
    appears that is short of it by more than that error.
    """
    # At most 1 / share names reach the share; twice as many leave room for the error.
    top = F.expr(f"approx_top_k(message, {math.ceil(2 / share)}, {math.ceil(100 / share)})")
    found = messages.where(F.col("message").isNotNull()).agg(top.alias("top"), F.count(F.lit(1)).alias("n"))
    return (
        found.select("n", F.inline("top").alias("message", "approx_rows"))
        .where(F.col("approx_rows") >= F.col("n") * F.lit(share))
        .select("message", "approx_rows")
    )


def lateness_quantiles(lateness: DataFrame) -> DataFrame:
    """Hourly count, median and p99 of ``lateness_seconds`` by publish hour."""
    q = F.percentile_approx("lateness_seconds", [0.5, 0.99], QUANTILE_ACCURACY)
    return (
        lateness.groupBy(F.date_trunc("hour", F.col("publish_time")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
        .select("hour", "messages", F.col("q")[0].alias("median_lateness"), F.col("q")[1].alias("p99_lateness"))
    )
