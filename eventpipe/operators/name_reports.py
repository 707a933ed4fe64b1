"""Reports over families of message names and over the values that a name had."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventpipe.operators.message_reports import normalize_name, utc_day


def event_family_rollup(messages: DataFrame) -> DataFrame:
    """Rows and distinct names per event family and day, with subtotals: ``(level, family, day, rows, names)``.

    A family is a normalised name without a number at its end, as single names
    run into the millions.  Rows without a name or a time are left out.  Names are
    counted from tables that have each name once per day, or once, so that no
    group has to hold its names.
    """
    name = normalize_name(F.col("message"))
    rows = messages.where(F.col("message").isNotNull() & F.col("timestamp").isNotNull())
    rows = rows.select(name.alias("name"), F.regexp_replace(name, r"-[0-9]+\z", "").alias("family"), utc_day(F.col("timestamp")).alias("day"))
    daily = rows.groupBy("family", "name", "day").agg(F.count("*").alias("n"))
    ever = daily.groupBy("family", "name").agg(F.sum("n").alias("n")).withColumn("day", F.lit(None).cast("date"))
    counts = F.sum("n").alias("rows"), F.count("*").alias("names")
    by_day = daily.groupingSets([["family", "day"], ["day"]], "family", "day").agg(F.grouping("family").alias("all"), *counts)
    in_all = ever.groupingSets([["family", "day"], ["day"]], "family", "day").agg(F.grouping("family").alias("all"), *counts)

    def level(part: str, whole: str):
        return F.when(F.col("all") == 0, part).otherwise(whole).alias("level")

    columns = "family", "day", "rows", "names"
    return by_day.select(level("family_day", "day"), *columns).union(in_all.select(level("family", "total"), *columns))


EVENT_FAMILY_ROLLUP_SQL = r"""
WITH named AS (
  SELECT lower(regexp_replace(message, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')) AS name,
         CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day
  FROM messages WHERE message IS NOT NULL AND timestamp IS NOT NULL),
families AS (SELECT name, regexp_replace(name, '-[0-9]+$', '') AS family, day FROM named)
SELECT CASE grouping(family, day) WHEN 0 THEN 'family_day' WHEN 1 THEN 'family' WHEN 2 THEN 'day' ELSE 'total' END AS level,
       family, day, COUNT(*) AS rows, COUNT(DISTINCT name) AS names
FROM families GROUP BY GROUPING SETS ((family, day), (family), (day), ()) HAVING COUNT(*) > 0
"""


def message_value_history(messages: DataFrame) -> DataFrame:
    """Periods in which a name kept its ``number_int``: ``(message, valid_from, valid_to, number_int, readings)``.

    Of rows with the same name and time the greatest value counts.  A name's
    readings are ordered within each hour, and one summary row per hour tells what
    came before and what follows, so no task has to order a whole busy name.
    """
    rows = messages.where(F.col("message").isNotNull() & F.col("timestamp").isNotNull() & F.col("number_int").isNotNull())
    rows = rows.select("message", F.date_trunc("hour", "timestamp").alias("hour"), "timestamp", "number_int").repartition("message", "hour")
    readings = rows.groupBy("message", "hour", "timestamp").agg(F.max("number_int").alias("value"))

    hours = readings.groupBy("message", "hour").agg(F.count("*").alias("n"), F.max_by("value", "timestamp").alias("last"))
    by_hour = Window.partitionBy("message").orderBy("hour")
    hours = hours.select(
        "message",
        "hour",
        F.lag("last").over(by_hour).alias("value_before"),
        F.coalesce(F.sum("n").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("n_before"),
        F.sum("n").over(Window.partitionBy("message")).alias("n_all"),
    )
    in_hour = Window.partitionBy("message", "hour").orderBy("timestamp")
    placed = readings.select("*", F.lag("value").over(in_hour).alias("value_ahead"), F.row_number().over(in_hour).alias("at"))
    placed = placed.join(hours, ["message", "hour"]).withColumn("at", F.col("at") + F.col("n_before"))
    starts = placed.where(~F.coalesce("value_ahead", "value_before").eqNullSafe(F.col("value")))

    start = F.struct("timestamp", "at")
    firsts = starts.groupBy("message", "hour").agg(F.min(start).alias("first"))
    firsts = firsts.select("message", "hour", F.lead("first").over(by_hour).alias("next_hours"))
    periods = starts.withColumn("next", F.lead(start).over(in_hour)).join(firsts, ["message", "hour"])
    following = F.coalesce("next", "next_hours")
    return periods.select(
        "message",
        F.col("timestamp").alias("valid_from"),
        following["timestamp"].alias("valid_to"),
        F.col("value").alias("number_int"),
        (F.coalesce(following["at"], F.col("n_all") + 1) - F.col("at")).alias("readings"),
    )


MESSAGE_VALUE_HISTORY_SQL = """
WITH readings AS (
  SELECT message, timestamp, MAX(number_int) AS value FROM messages
  WHERE message IS NOT NULL AND timestamp IS NOT NULL AND number_int IS NOT NULL GROUP BY 1, 2),
marked AS (SELECT *, lag(value) OVER w IS DISTINCT FROM value AS starts FROM readings WINDOW w AS (PARTITION BY message ORDER BY timestamp)),
numbered AS (SELECT *, SUM(CAST(starts AS INTEGER)) OVER (PARTITION BY message ORDER BY timestamp) AS period FROM marked),
periods AS (SELECT message, period, MIN(timestamp) AS valid_from, MIN(value) AS number_int, COUNT(*) AS readings FROM numbered GROUP BY 1, 2)
SELECT message, valid_from, lead(valid_from) OVER (PARTITION BY message ORDER BY period) AS valid_to, number_int, readings FROM periods
"""
