"""Reports over the ``messages`` table.

Names compare byte for byte (Spark's default binary collation) and days and
hours are UTC.  Per-name reports are written to survive a hot name holding a
large share of all rows: aggregations combine map-side before the shuffle,
and per-name orderings are split by time or by a salt so no single task owns
a whole hot name (see each function).

Each ``*_SQL`` constant states the same result in DuckDB SQL over a view
named ``messages``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpipe.operators.enrich import sum_column

# Salt buckets used to split one name's rows across tasks in two-phase top-k.
SALT_BUCKETS = 64
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def finite(col: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def utc_day(col: Column) -> Column:
    return F.to_date(col)


def _micros(col: Column) -> Column:
    return F.unix_micros(col)


ENRICH_SUM_SQL = """
SELECT message, number_int, number_float, "timestamp",
       CAST(number_int AS DOUBLE) + number_float AS sum
FROM messages
"""


def daily_sum_totals(messages: DataFrame) -> DataFrame:
    """Per UTC event day: rows, rows with a finite ``sum``, and the total of those sums."""
    s = sum_column()
    return (
        messages.where(F.col("timestamp").isNotNull())
        .select(utc_day(F.col("timestamp")).alias("day"), s.alias("s"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(finite(F.col("s"))).alias("summed_rows"),
            F.coalesce(F.sum(F.when(finite(F.col("s")), F.col("s"))), F.lit(0.0)).alias("sum_total"),
        )
    )


DAILY_SUM_TOTALS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE isfinite(CAST(number_int AS DOUBLE) + number_float)) AS summed_rows,
       COALESCE(SUM(CAST(number_int AS DOUBLE) + number_float)
                FILTER (WHERE isfinite(CAST(number_int AS DOUBLE) + number_float)), 0.0) AS sum_total
FROM messages WHERE "timestamp" IS NOT NULL GROUP BY 1
"""


def hourly_message_volume(messages: DataFrame) -> DataFrame:
    """Rows and distinct names per UTC event-time hour."""
    return (
        messages.where(F.col("timestamp").isNotNull())
        .groupBy(F.date_trunc("hour", F.col("timestamp")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col("message")).alias("distinct_names"))
    )


HOURLY_MESSAGE_VOLUME_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour,
       COUNT(*) AS rows, COUNT(DISTINCT message) AS distinct_names
FROM messages WHERE "timestamp" IS NOT NULL GROUP BY 1
"""


def duplicate_message_rows(messages: DataFrame) -> DataFrame:
    """Groups of identical rows (nulls, NaNs and signed zeros match) with their copy count."""
    cols = ["message", "number_int", "number_float", "timestamp"]
    return messages.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


DUPLICATE_MESSAGE_ROWS_SQL = """
SELECT message, number_int, number_float, "timestamp", COUNT(*) AS copies
FROM messages GROUP BY ALL HAVING COUNT(*) > 1
"""


def _latest_key() -> Column:
    # Greatest non-null timestamp first; equal timestamps broken by the numbers
    # so the chosen row is the same on every run.
    return F.struct(
        F.col("timestamp").isNotNull(),
        F.col("timestamp"),
        F.col("number_int").isNotNull(),
        F.col("number_int"),
        F.col("number_float").isNotNull(),
        F.col("number_float"),
    )


def latest_per_message(messages: DataFrame) -> DataFrame:
    """Newest row (by event time) and row count of each non-null name.

    One aggregation with map-side combine: ``max_by`` keeps one candidate per
    name per task, so a hot name costs no more than any other.
    """
    best = F.max_by(F.struct("number_int", "number_float", "timestamp"), _latest_key())
    return (
        messages.where(F.col("message").isNotNull())
        .groupBy("message")
        .agg(best.alias("best"), F.count(F.lit(1)).alias("rows"))
        .select("message", "best.number_int", "best.number_float", "best.timestamp", "rows")
    )


LATEST_PER_MESSAGE_SQL = """
SELECT message, b.number_int, b.number_float, b."timestamp", rows FROM (
  SELECT message,
         arg_max({'number_int': number_int, 'number_float': number_float, 'timestamp': "timestamp"},
                 ("timestamp" IS NOT NULL, "timestamp", number_int IS NOT NULL, number_int,
                  number_float IS NOT NULL, number_float)) AS b,
         COUNT(*) AS rows
  FROM messages WHERE message IS NOT NULL GROUP BY message)
"""


def message_stats_by_name(messages: DataFrame) -> DataFrame:
    """Per name (nulls form one group): rows, exact integer total, mean finite float, first/last seen."""
    x = F.col("number_float")
    return messages.groupBy("message").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("number_int").cast("decimal(38,0)")).cast("decimal(38,0)").alias("int_total"),
        F.avg(F.when(finite(x), x)).alias("float_mean"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


MESSAGE_STATS_BY_NAME_SQL = """
SELECT message, COUNT(*) AS rows,
       CAST(SUM(CAST(number_int AS HUGEINT)) AS DECIMAL(38,0)) AS int_total,
       AVG(number_float) FILTER (WHERE isfinite(number_float)) AS float_mean,
       MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen
FROM messages GROUP BY message
"""


def _two_phase_top(
    df: DataFrame, group: list[str], order: list[Column], k: int, salt: Column, rank_name: str
) -> DataFrame:
    """Exact top-k per group, skew-safe.

    Phase one ranks within (group, salt) and keeps k rows per salt value, so
    a hot group is spread over as many tasks as it has salt values; phase two
    ranks the survivors of each group (at most k per salt value).  Every row
    of the true top k survives phase one because it is in the top k of its
    own salt value.
    """
    salted = df.withColumn("_ep_salt", salt)
    local = Window.partitionBy(*group, "_ep_salt").orderBy(*order)
    kept = salted.withColumn("_ep_local", F.row_number().over(local)).where(F.col("_ep_local") <= k)
    overall = Window.partitionBy(*group).orderBy(*order)
    return (
        kept.withColumn(rank_name, F.row_number().over(overall))
        .where(F.col(rank_name) <= k)
        .drop("_ep_salt", "_ep_local")
    )


def top_messages_daily(messages: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest names per UTC event day, ties by name in code-point order.

    Counts are combined map-side; the per-day ranking is salted by name so a
    day with millions of names is ranked by many tasks.
    """
    counts = (
        messages.where(F.col("message").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(utc_day(F.col("timestamp")).alias("day"), "message")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    salt = F.pmod(F.xxhash64("message"), F.lit(SALT_BUCKETS))
    ranked = _two_phase_top(counts, ["day"], [F.desc("rows"), F.asc("message")], k, salt, "rank")
    return ranked.select("day", F.col("rank").cast("int"), "message", "rows")


TOP_MESSAGES_DAILY_SQL = """
SELECT day, CAST(rank AS INTEGER) AS rank, message, rows FROM (
  SELECT day, message, rows, ROW_NUMBER() OVER (PARTITION BY day ORDER BY rows DESC, message) AS rank
  FROM (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, message, COUNT(*) AS rows
        FROM messages WHERE message IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""


def latest_three_per_message(messages: DataFrame, k: int = 3) -> DataFrame:
    """The k most recent rows of each name, duplicates counted as separate rows.

    Equal timestamps are ordered by the numbers so the result is repeatable.
    The ranking is two-phase, salted by input partition, so a hot name is
    ranked by as many tasks as the input has splits.
    """
    rows = messages.where(F.col("message").isNotNull() & F.col("timestamp").isNotNull())
    order = [F.desc("timestamp"), F.desc_nulls_last("number_int"), F.desc_nulls_last("number_float")]
    # The input partition is the salt: a phase-one group never exceeds one
    # input split, however large the name, and there are as many groups per
    # name as the input has splits.
    ranked = _two_phase_top(rows, ["message"], order, k, F.spark_partition_id(), "rank")
    return ranked.select("message", F.col("rank").cast("int"), "timestamp", "number_int", "number_float")


LATEST_THREE_PER_MESSAGE_SQL = """
SELECT message, CAST(rank AS INTEGER) AS rank, "timestamp", number_int, number_float FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY message
                               ORDER BY "timestamp" DESC, number_int DESC NULLS LAST,
                                        number_float DESC NULLS LAST) AS rank
  FROM messages WHERE message IS NOT NULL AND "timestamp" IS NOT NULL)
WHERE rank <= 3
"""


def running_totals_per_message(messages: DataFrame, bucket_micros: int = MICROS_PER_MINUTE) -> DataFrame:
    """Running row count and exact integer total per name up to each row's event time.

    Skew-safe prefix sums in three steps, none of which puts a whole name in
    one task:

    1. combine rows per (name, timestamp): counts and integer sums;
    2. total those per (name, minute) and carry the totals of earlier
       minutes forward (a window over at most one row per minute of the
       name's history);
    3. run the prefix sum inside each (name, bucket) and add the carry.

    Rows are then joined back on (name, timestamp); a hot (name, timestamp)
    pair is split by adaptive skew-join handling.
    """
    rows = messages.where(F.col("message").isNotNull() & F.col("timestamp").isNotNull())
    # Rows combine per instant before any shuffle; the totals are then dealt by
    # (name, minute) once, for the minute totals and the in-minute running sums.
    per_instant = (
        rows.withColumn("bucket", F.floor(_micros(F.col("timestamp")) / F.lit(bucket_micros)))
        .groupBy("message", "bucket", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("number_int").cast("decimal(38,0)")).alias("s"),
        )
        .repartition("message", "bucket")
    )
    per_bucket = per_instant.groupBy("message", "bucket").agg(
        F.sum("n").alias("bn"), F.sum("s").alias("bs")
    )
    before = Window.partitionBy("message").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        "message",
        "bucket",
        F.coalesce(F.sum("bn").over(before), F.lit(0)).alias("carry_n"),
        F.sum("bs").over(before).alias("carry_s"),
    )
    inside = Window.partitionBy("message", "bucket").orderBy("timestamp").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = (
        per_instant.select(
            "message",
            "timestamp",
            "bucket",
            F.sum("n").over(inside).alias("in_n"),
            F.sum("s").over(inside).alias("in_s"),
        )
        .join(carry, ["message", "bucket"])
        .select(
            "message",
            "timestamp",
            (F.col("in_n") + F.col("carry_n")).cast("bigint").alias("running_rows"),
            F.when(
                F.col("in_s").isNull() & F.col("carry_s").isNull(), F.lit(0)
            ).otherwise(F.coalesce(F.col("in_s"), F.lit(0)) + F.coalesce(F.col("carry_s"), F.lit(0)))
            .cast("decimal(38,0)")
            .alias("running_int_total"),
        )
    )
    return rows.select("message", "timestamp", "number_int").join(running, ["message", "timestamp"]).select(
        "message", "timestamp", "number_int", "running_rows", "running_int_total"
    )


RUNNING_TOTALS_PER_MESSAGE_SQL = """
SELECT message, "timestamp", number_int,
       COUNT(*) OVER w AS running_rows,
       CAST(COALESCE(SUM(CAST(number_int AS HUGEINT)) OVER w, 0) AS DECIMAL(38,0)) AS running_int_total
FROM messages WHERE message IS NOT NULL AND "timestamp" IS NOT NULL
WINDOW w AS (PARTITION BY message ORDER BY "timestamp" RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def rolling_float_average_24h(
    messages: DataFrame, window_micros: int = MICROS_PER_DAY, bucket_micros: int = MICROS_PER_MINUTE
) -> DataFrame:
    """Per row: rows and mean finite ``number_float`` of its name in (t - 24h, t].

    Skew-safe and without subtracting float sums.  Rows are combined per
    (name, instant); every window then splits into three sums over
    partitions bounded by one minute of one name, or by the minutes of one
    name's history:

    * the whole minutes strictly inside the window, from per-(name, minute)
      totals with a RANGE frame over minutes;
    * the rows of the row's own minute up to its instant (a running sum
      within the minute);
    * the rows of the minute holding ``t - 24h`` that come after that instant:
      the row's first two sums go to that minute, are placed among its rows,
      and take up a running sum from the end of the minute.

    ``window_micros`` must be a whole number of ``bucket_micros``.
    """
    if window_micros % bucket_micros:
        raise ValueError("window_micros must be a multiple of bucket_micros")
    x = F.col("number_float")
    rows = messages.where(F.col("message").isNotNull() & F.col("timestamp").isNotNull()).select(
        "message", "timestamp", "number_float"
    )
    t = _micros(F.col("timestamp"))
    place = F.pmod(t, F.lit(bucket_micros))
    sums = ("c", "fc", "fs")
    # Rows combine per instant before any shuffle.  The totals are then dealt by (name, minute)
    # once: all three sums need the same columns of them, so Spark writes these files only once.
    instants = (
        rows.groupBy("message", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("c"),
            F.count_if(finite(x)).alias("fc"),
            F.sum(F.when(finite(x), x)).alias("fs"),
        )
        .repartition("message", t - place)
        .select("message", (t - place).alias("minute"), place.alias("place"), *sums)
    )
    in_minute = Window.partitionBy("message", "minute")

    def plus(k: str, other: Column) -> Column:
        return (F.coalesce(F.col(k), F.lit(0)) + F.coalesce(other, F.lit(0))).alias(k)

    # Whole minutes strictly between the window's two boundary minutes; most rare names have none.
    minutes = instants.groupBy("message", "minute").agg(*[F.sum(k).alias(k) for k in sums])
    inner = Window.partitionBy("message").orderBy("minute").rangeBetween(bucket_micros - window_micros, -bucket_micros)
    middle = minutes.select("message", "minute", *[F.sum(k).over(inner).alias(f"mid_{k}") for k in sums]).where("mid_c > 0")
    # The row's own minute, up to and including its instant.
    upto = in_minute.orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    head = instants.select("message", "minute", "place", *[F.sum(k).over(upto).alias(k) for k in sums])
    recent = head.join(middle, ["message", "minute"], "left").select(
        "message", (F.col("minute") - window_micros).alias("minute"), "place", *[plus(k, F.col(f"mid_{k}")) for k in sums]
    )
    # The boundary minute after t - 24h.  Both sides are dealt alike, so their union needs no shuffle.
    after = in_minute.orderBy(F.desc("place")).rangeBetween(Window.unboundedPreceding, -1)
    boundary = instants.withColumn("q", F.lit(False)).unionByName(
        recent.repartition("message", "minute").withColumn("q", F.lit(True))
    )
    totals = boundary.select(
        "message", "minute", "place", "q", *[plus(k, F.sum(F.when(~F.col("q"), F.col(k))).over(after)) for k in sums]
    ).where("q")
    per_instant = totals.select(
        "message",
        F.timestamp_micros(F.col("minute") + window_micros + F.col("place")).alias("timestamp"),
        F.col("c").alias("rows_24h"),
        F.when(F.col("fc") > 0, F.col("fs") / F.col("fc")).alias("avg_24h"),
    )
    return rows.join(per_instant, ["message", "timestamp"]).select(
        "message", "timestamp", "number_float", "rows_24h", "avg_24h"
    )


ROLLING_FLOAT_AVERAGE_24H_SQL = """
SELECT message, "timestamp", number_float,
       COUNT(*) OVER w AS rows_24h,
       AVG(number_float) FILTER (WHERE isfinite(number_float)) OVER w AS avg_24h
FROM messages WHERE message IS NOT NULL AND "timestamp" IS NOT NULL
WINDOW w AS (PARTITION BY message ORDER BY epoch_us("timestamp")
             RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
"""


def silent_message_gaps(
    messages: DataFrame, min_gap_seconds: int = 6 * 3600, bucket_micros: int = MICROS_PER_MINUTE
) -> DataFrame:
    """Consecutive distinct event times of a name more than ``min_gap_seconds`` apart.

    Skew-safe: distinct instants are ordered within (name, minute); the gap
    that crosses into a minute is found from a per-(name, minute) summary of
    first and last instants, a window over at most one row per minute of the
    name's history.
    """
    # Repeated instants go before any shuffle; the rest is dealt by (name, minute)
    # once, for the per-minute summary and the in-minute ordering.
    instants = (
        messages.where(F.col("message").isNotNull() & F.col("timestamp").isNotNull())
        .select("message", "timestamp", F.floor(_micros(F.col("timestamp")) / F.lit(bucket_micros)).alias("bucket"))
        .distinct()
        .repartition("message", "bucket")
    )
    inside = Window.partitionBy("message", "bucket").orderBy("timestamp")
    within = instants.select(
        "message", F.lag("timestamp").over(inside).alias("gap_start"), F.col("timestamp").alias("gap_end")
    ).where(F.col("gap_start").isNotNull())
    buckets = instants.groupBy("message", "bucket").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    across = buckets.select(
        "message",
        F.lag("last").over(Window.partitionBy("message").orderBy("bucket")).alias("gap_start"),
        F.col("first").alias("gap_end"),
    ).where(F.col("gap_start").isNotNull())
    gap = (_micros(F.col("gap_end")) - _micros(F.col("gap_start"))) / F.lit(1_000_000.0)
    return (
        within.unionByName(across)
        .select("message", "gap_start", "gap_end", gap.alias("gap_seconds"))
        .where(F.col("gap_seconds") > F.lit(float(min_gap_seconds)))
    )


SILENT_MESSAGE_GAPS_SQL = """
SELECT message, gap_start, gap_end, gap_seconds FROM (
  SELECT message, LAG("timestamp") OVER (PARTITION BY message ORDER BY "timestamp") AS gap_start,
         "timestamp" AS gap_end,
         (epoch_us("timestamp") - epoch_us(LAG("timestamp") OVER (PARTITION BY message ORDER BY "timestamp"))) / 1e6 AS gap_seconds
  FROM (SELECT DISTINCT message, "timestamp" FROM messages
        WHERE message IS NOT NULL AND "timestamp" IS NOT NULL))
WHERE gap_seconds > 21600
"""

def session_activity(
    messages: DataFrame, min_gap_seconds: int = 6 * 3600, bucket_micros: int = MICROS_PER_MINUTE
) -> DataFrame:
    """Activity sessions per name: runs of event times without a silence over ``min_gap_seconds``.

    One row per session: ``message``, ``session_start``, ``session_end`` (first
    and last event time) and ``rows`` (rows in the session, duplicates
    included).  The complement of :func:`silent_message_gaps`.

    Skew-safe like the gap finder: instants are combined per (name, time)
    map-side, ordered within (name, minute), and session starts are carried
    across minutes through a per-(name, minute) summary, a window over at most
    one row per minute of the name's history.
    """
    gap = F.lit(min_gap_seconds * 1_000_000)
    instants = (
        messages.where(F.col("message").isNotNull() & F.col("timestamp").isNotNull())
        .withColumn("bucket", F.floor(_micros(F.col("timestamp")) / F.lit(bucket_micros)))
        .groupBy("message", "bucket", "timestamp")
        .agg(F.count(F.lit(1)).alias("n"))
        .repartition("message", "bucket")
        .withColumn("t", _micros(F.col("timestamp")))
    )
    inside = Window.partitionBy("message", "bucket").orderBy("t")
    by_bucket = Window.partitionBy("message").orderBy("bucket")
    summary = instants.groupBy("message", "bucket").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    summary = summary.withColumn("prev_last", F.lag("last").over(by_bucket))
    # An instant starts a session when the previous instant of its name is
    # missing or more than the gap earlier; the previous instant is in the
    # same minute, or it is the last instant of an earlier minute.
    local = instants.join(summary.select("message", "bucket", "prev_last"), ["message", "bucket"]).withColumn(
        "prev", F.coalesce(F.lag("t").over(inside), F.col("prev_last"))
    )
    flagged = local.withColumn("starts", F.col("prev").isNull() | (F.col("t") - F.col("prev") > gap))
    flagged = flagged.withColumn(
        "start_here",
        F.max(F.when(F.col("starts"), F.col("t"))).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    last_start = flagged.groupBy("message", "bucket").agg(F.max(F.when(F.col("starts"), F.col("t"))).alias("bucket_start"))
    carried = last_start.withColumn(
        "carry",
        F.last("bucket_start", ignorenulls=True).over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
    )
    sessions = flagged.join(carried.select("message", "bucket", "carry"), ["message", "bucket"]).withColumn(
        "session", F.coalesce(F.col("start_here"), F.col("carry"))
    )
    return sessions.groupBy("message", "session").agg(
        F.timestamp_micros(F.min("t")).alias("session_start"),
        F.timestamp_micros(F.max("t")).alias("session_end"),
        F.sum("n").alias("rows"),
    ).drop("session")


SESSION_ACTIVITY_SQL = """
WITH i AS (SELECT message, "timestamp", COUNT(*) AS n FROM messages
           WHERE message IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2),
     f AS (SELECT *, CASE WHEN LAG("timestamp") OVER w IS NULL
                            OR epoch_us("timestamp") - epoch_us(LAG("timestamp") OVER w) > 21600000000
                          THEN 1 ELSE 0 END AS starts
           FROM i WINDOW w AS (PARTITION BY message ORDER BY "timestamp")),
     s AS (SELECT *, SUM(starts) OVER (PARTITION BY message ORDER BY "timestamp"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM f)
SELECT message, MIN("timestamp") AS session_start, MAX("timestamp") AS session_end, CAST(SUM(n) AS BIGINT) AS rows
FROM s GROUP BY message, session
"""

# Unicode White_Space characters trimmed from both ends of a name.
WHITE_SPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def normalize_name(col: Column) -> Column:
    """Strip surrounding Unicode white space, then lower-case by Unicode case mapping."""
    pattern = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
    return F.lower(F.regexp_replace(col, pattern, ""))


def name_variants(messages: DataFrame) -> DataFrame:
    """Normalised names reached from two or more distinct raw names.

    Two aggregations, both combined map-side: rows per raw name, then raw
    names and rows per normalised name.
    """
    per_name = messages.where(F.col("message").isNotNull()).groupBy("message").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_name.groupBy(normalize_name(F.col("message")).alias("normalized"))
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
        .where(F.col("variants") >= 2)
    )


NAME_VARIANTS_SQL = r"""
SELECT normalized, COUNT(*) AS variants, CAST(SUM(n) AS BIGINT) AS rows FROM (
  SELECT lower(regexp_replace(message, '^[\t\n\x0B\f\r\x{85}\pZ]+|[\t\n\x0B\f\r\x{85}\pZ]+$', '', 'g')) AS normalized,
         COUNT(*) AS n
  FROM messages WHERE message IS NOT NULL GROUP BY message)
GROUP BY normalized HAVING COUNT(*) >= 2
"""
