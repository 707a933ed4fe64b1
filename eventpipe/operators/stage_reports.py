"""Reports over the dead-letter table and across all stage tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpipe.operators.message_reports import utc_day

# Rules that map a dead-letter text to an error code, first match wins.
# Each is (code, kind, text): kind is "quoted_key", "prefix" or "contains".
DEAD_LETTER_RULES = (
    ("missing_field", "quoted_key", ("message", "number_int", "number_float", "timestamp")),
    ("invalid_int", "prefix", ("invalid literal for int()", "int() argument must be")),
    ("invalid_float", "contains", ("could not convert string to float",)),
    ("invalid_utf8", "prefix", ("'utf-8' codec",)),
    ("malformed_json", "prefix", ("Expecting ", "Extra data", "Unterminated")),
    ("not_an_object", "contains", ("indices must be", "object is not subscriptable")),
)
KNOWN_CODES = (
    "invalid_utf8",
    "malformed_json",
    "not_an_object",
    "missing_field",
    "invalid_int",
    "invalid_float",
    "invalid_string",
    "invalid_timestamp",
)


def dead_letter_code(col):
    """Error code of a dead-letter text, from :data:`DEAD_LETTER_RULES`; ``other`` if none match."""
    rule = F.when(col.isin(*KNOWN_CODES), col)
    for code, kind, texts in DEAD_LETTER_RULES:
        if kind == "quoted_key":
            test = col.isin(*[f"'{t}'" for t in texts])
        elif kind == "prefix":
            test = reduce(lambda a, b: a | b, [col.startswith(t) for t in texts])
        else:
            test = reduce(lambda a, b: a | b, [col.contains(t) for t in texts])
        rule = rule.when(test, F.lit(code))
    return rule.otherwise(F.lit("other"))


def classify_dead_letters(errors: DataFrame) -> DataFrame:
    """Every ``errors`` row with the error code its text maps to."""
    return errors.select("err_message", "timestamp", dead_letter_code(F.col("err_message")).alias("error_code"))


CLASSIFY_DEAD_LETTERS_SQL = """
SELECT err_message, "timestamp",
  CASE WHEN err_message IN ('invalid_utf8', 'malformed_json', 'not_an_object', 'missing_field',
                            'invalid_int', 'invalid_float', 'invalid_string', 'invalid_timestamp') THEN err_message
       WHEN err_message IN ('''message''', '''number_int''', '''number_float''', '''timestamp''') THEN 'missing_field'
       WHEN starts_with(err_message, 'invalid literal for int()') OR starts_with(err_message, 'int() argument must be') THEN 'invalid_int'
       WHEN contains(err_message, 'could not convert string to float') THEN 'invalid_float'
       WHEN starts_with(err_message, '''utf-8'' codec') THEN 'invalid_utf8'
       WHEN starts_with(err_message, 'Expecting ') OR starts_with(err_message, 'Extra data')
            OR starts_with(err_message, 'Unterminated') THEN 'malformed_json'
       WHEN contains(err_message, 'indices must be') OR contains(err_message, 'object is not subscriptable') THEN 'not_an_object'
       ELSE 'other' END AS error_code
FROM errors
"""


def dead_letter_daily(errors: DataFrame) -> DataFrame:
    """Occurrences per UTC day and exact error text (nulls form their own groups)."""
    return errors.groupBy(utc_day(F.col("timestamp")).alias("day"), "err_message").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


DEAD_LETTER_DAILY_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, err_message, COUNT(*) AS occurrences
FROM errors GROUP BY 1, 2
"""


def error_text_drift(errors: DataFrame) -> DataFrame:
    """Per UTC day, dead-letter texts seen that day for the first time, to spot new producer bugs.

    One row per (day, err_message) where the day is the text's first day:
    its occurrences that day and its error code.  Texts are combined per
    (text, day) map-side before the first day of each text is taken.
    """
    per_day = (
        errors.where(F.col("timestamp").isNotNull() & F.col("err_message").isNotNull())
        .groupBy("err_message", utc_day(F.col("timestamp")).alias("day"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    first = per_day.groupBy("err_message").agg(F.min_by(F.struct("day", "occurrences"), F.col("day")).alias("f"))
    return first.select(
        F.col("f.day").alias("day"),
        "err_message",
        dead_letter_code(F.col("err_message")).alias("error_code"),
        F.col("f.occurrences").alias("occurrences"),
    )


ERROR_TEXT_DRIFT_SQL = """
WITH d AS (SELECT err_message, CAST(timezone('UTC', "timestamp") AS DATE) AS day, COUNT(*) AS occurrences
           FROM errors WHERE "timestamp" IS NOT NULL AND err_message IS NOT NULL GROUP BY 1, 2),
     f AS (SELECT err_message, MIN(day) AS day FROM d GROUP BY err_message)
SELECT d.day, d.err_message, c.error_code, d.occurrences
FROM d JOIN f USING (err_message, day)
JOIN (SELECT DISTINCT err_message, error_code FROM (""" + CLASSIFY_DEAD_LETTERS_SQL + """)) c USING (err_message)
"""


def daily_table_counts(
    requests: DataFrame, raw_archive: DataFrame, topic: DataFrame, messages: DataFrame, errors: DataFrame
) -> DataFrame:
    """One row per UTC day: traffic in every stage table, 0 where a table had none.

    Each table is reduced to daily counts on its own (combined map-side); only
    those small results are unioned and summed.
    """
    parts = [
        (requests, "received_at", "requests"),
        (raw_archive, "timestamp", "archived"),
        (topic, "publish_time", "deliveries"),
        (messages, "timestamp", "messages"),
        (errors, "timestamp", "errors"),
    ]
    names = [name for _, _, name in parts]
    daily = []
    for df, ts, name in parts:
        counts = df.where(F.col(ts).isNotNull()).groupBy(utc_day(F.col(ts)).alias("day")).agg(F.count(F.lit(1)).alias("n"))
        daily.append(counts.select("day", *[(F.col("n") if n == name else F.lit(0).cast("bigint")).alias(n) for n in names]))
    union = reduce(DataFrame.unionByName, daily)
    return union.groupBy("day").agg(*[F.sum(n).cast("bigint").alias(n) for n in names])


DAILY_TABLE_COUNTS_SQL = """
WITH d AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, 1 AS requests, 0 AS archived, 0 AS deliveries, 0 AS messages, 0 AS errors FROM requests
  UNION ALL SELECT CAST(timezone('UTC', "timestamp") AS DATE), 0, 1, 0, 0, 0 FROM raw_archive
  UNION ALL SELECT CAST(timezone('UTC', publish_time) AS DATE), 0, 0, 1, 0, 0 FROM topic_messages
  UNION ALL SELECT CAST(timezone('UTC', "timestamp") AS DATE), 0, 0, 0, 1, 0 FROM messages WHERE "timestamp" IS NOT NULL
  UNION ALL SELECT CAST(timezone('UTC', "timestamp") AS DATE), 0, 0, 0, 0, 1 FROM errors)
SELECT day, SUM(requests)::BIGINT AS requests, SUM(archived)::BIGINT AS archived, SUM(deliveries)::BIGINT AS deliveries,
       SUM(messages)::BIGINT AS messages, SUM(errors)::BIGINT AS errors
FROM d GROUP BY day
"""
