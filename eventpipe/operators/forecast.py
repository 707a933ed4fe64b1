"""Capacity forecast of hourly message volume from topic publish history.

The forecast for an hour of the day after the last publish day is the mean of
the distinct messages published at that hour on all earlier days, empty hours
counting as 0, with a band of two standard deviations.  A day weighs half as
much as one two weeks later, so the forecast follows growth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days after which a day's weight is halved.
HALF_LIFE = 14


def hourly_volume_forecast(topic: DataFrame) -> DataFrame:
    """Columns: hour, forecast, low, high, history_days (days of history used)."""
    per_id = topic.select("message_id", F.date_trunc("hour", "publish_time").alias("hour")).dropDuplicates(["message_id"])
    hourly = per_id.groupBy("hour").agg(F.count(F.lit(1)).alias("n"))
    days = topic.agg(F.to_date(F.min("publish_time")).alias("first"), F.to_date(F.max("publish_time")).alias("last"))
    grid = days.where("first IS NOT NULL").select("first", "last", F.explode(F.sequence("first", "last")).alias("day"))
    grid = grid.select("first", "last", "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
    at = F.to_timestamp("day") + F.make_dt_interval(hours=F.col("h"))
    weight = F.pow(F.lit(0.5), F.datediff("last", "day") / HALF_LIFE).alias("w")
    history = grid.select("first", "last", "h", at.alias("hour"), weight).join(hourly, "hour", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("double")
    total = F.sum("w")
    stats = history.groupBy("h", "first", "last").agg(
        (F.sum(F.col("w") * n) / total).alias("mean"), (F.sum(F.col("w") * n * n) / total).alias("square")
    )
    band = 2 * F.sqrt(F.greatest(F.lit(0.0), F.col("square") - F.col("mean") * F.col("mean")))
    return stats.select(
        (F.to_timestamp(F.date_add("last", 1)) + F.make_dt_interval(hours=F.col("h"))).alias("hour"),
        F.col("mean").alias("forecast"),
        F.greatest(F.lit(0.0), F.col("mean") - band).alias("low"),
        (F.col("mean") + band).alias("high"),
        (F.datediff("last", "first") + 1).alias("history_days"),
    )
