"""Reports over topic deliveries: parse outcomes, duplicates, lateness, sizes and keys.

Delivery is at least once and all copies of a ``message_id`` are identical,
so per-message reports classify every row (a narrow, per-row step) and
only then deduplicate the small ``(message_id, ...)`` projection; payload
bytes are never shuffled to remove copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpipe.functions.json import ROOT, written_number
from eventpipe.functions.numbers import to_double, to_int64
from eventpipe.functions.text import decode_utf8
from eventpipe.functions.times import event_time_of, parse_instant
from eventpipe.operators.message_reports import utc_day
from eventpipe.operators.records import FIELDS, _DOC, _TEXT, classify, kind_of, payload_fields, text_of, value_of

EXPECTED_KEYS = FIELDS


def dedup_deliveries(topic: DataFrame) -> DataFrame:
    """One row per ``message_id``; any copy serves, since copies are identical."""
    return topic.dropDuplicates(["message_id"])


def duplicate_deliveries(topic: DataFrame) -> DataFrame:
    """Ids delivered more than once, with their number of deliveries."""
    return (
        topic.groupBy("message_id")
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .where(F.col("deliveries") > 1)
    )


DUPLICATE_DELIVERIES_SQL = """
SELECT message_id, COUNT(*) AS deliveries FROM topic_messages GROUP BY message_id HAVING COUNT(*) > 1
"""

DEDUP_TOPIC_BATCH_SQL = """
SELECT message_id, any_value(publish_time) AS publish_time, any_value(value) AS value
FROM topic_messages GROUP BY message_id
"""


def route_records(topic: DataFrame) -> DataFrame:
    """``(message_id, error_code)`` per delivery; null code for a good record."""
    return classify(topic).select("message_id", "error_code")


def validate_utf8(topic: DataFrame) -> DataFrame:
    """``(message_id, valid, text)``: UTF-8 check and decoded text per delivery."""
    text = decode_utf8(F.col("value"))
    return topic.select("message_id", text.isNotNull().alias("valid"), text.alias("text"))


def coerce_numbers(topic: DataFrame) -> DataFrame:
    """Both number fields converted, for object payloads that hold both keys."""
    fields = payload_fields(topic)
    return fields.where(
        F.col("_ep_is_object") & (kind_of("number_int") != "absent") & (kind_of("number_float") != "absent")
    ).select(
        "message_id",
        to_int64(value_of("number_int"), kind_of("number_int"), text_of("number_int")).alias("int_value"),
        to_double(value_of("number_float"), kind_of("number_float"), text_of("number_float")).alias("float_value"),
    )


def coerce_timestamps(topic: DataFrame) -> DataFrame:
    """Event time converted, for object payloads that hold a ``timestamp`` key."""
    fields = payload_fields(topic).where(F.col("_ep_is_object") & (kind_of("timestamp") != "absent"))
    instant = fields.select("message_id", kind_of("timestamp").alias("k"), parse_instant(kind_of("timestamp"), text_of("timestamp")).alias("i"))
    return (
        instant.select("message_id", event_time_of(F.col("k"), F.col("i")).alias("e"))
        .select("message_id", F.col("e.event_time").alias("event_time"), F.col("e.failed").alias("failed"))
    )


def outcomes_per_message(topic: DataFrame) -> DataFrame:
    """``(message_id, publish_time, error_code, timestamp)`` once per message id."""
    return classify(topic).select("message_id", "publish_time", "error_code", "timestamp").dropDuplicates(["message_id"])


def hourly_topic_error_rate(topic: DataFrame) -> DataFrame:
    """Per publish hour: distinct messages, those that fail parsing, and the share."""
    per_id = outcomes_per_message(topic)
    return (
        per_id.groupBy(F.date_trunc("hour", F.col("publish_time")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("error_code").isNotNull()).alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("messages"))
    )


def error_code_daily(topic: DataFrame) -> DataFrame:
    """Distinct failed messages per publish day and error code."""
    per_id = outcomes_per_message(topic)
    return (
        per_id.where(F.col("error_code").isNotNull())
        .groupBy(utc_day(F.col("publish_time")).alias("day"), "error_code")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def error_spike_hours(topic: DataFrame, factor: float = 3.0, floor: int = 10, window_hours: int = 24) -> DataFrame:
    """Hours whose failed messages reach ``floor`` and exceed ``factor`` x the prior-day hourly mean.

    The baseline of hour h is the mean over the ``window_hours`` hours before
    it, empty hours counting as 0.  It is computed by sending each hour's
    count to the following ``window_hours`` hours and summing, a distributed
    aggregation over hourly counts rather than an ordered window over one
    partition.
    """
    per_id = outcomes_per_message(topic).where(F.col("error_code").isNotNull())
    hourly = per_id.groupBy(F.date_trunc("hour", F.col("publish_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("errors")
    )
    shifts = F.sequence(F.lit(1), F.lit(window_hours))
    spread = hourly.select(
        F.explode(shifts).alias("k"), "hour", "errors"
    ).select(
        (F.col("hour") + F.make_dt_interval(hours=F.col("k"))).alias("hour"), F.col("errors").alias("prior")
    )
    baseline = spread.groupBy("hour").agg((F.sum("prior") / F.lit(float(window_hours))).alias("baseline"))
    return (
        hourly.join(baseline, "hour", "left")
        .select("hour", "errors", F.coalesce(F.col("baseline"), F.lit(0.0)).alias("baseline"))
        .where((F.col("errors") >= floor) & (F.col("errors") > F.lit(factor) * F.col("baseline")))
    )


def event_lateness(topic: DataFrame) -> DataFrame:
    """Distinct good messages with an event time: publish time minus event time, in seconds."""
    per_id = outcomes_per_message(topic).where(F.col("error_code").isNull() & F.col("timestamp").isNotNull())
    lateness = (F.unix_micros(F.col("publish_time")) - F.unix_micros(F.col("timestamp"))) / F.lit(1_000_000.0)
    return per_id.select(
        "message_id", "publish_time", F.col("timestamp").alias("event_time"), lateness.alias("lateness_seconds")
    )


def late_event_share(lateness: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Per publish day: messages, those later than the threshold, and their share."""
    return (
        lateness.groupBy(utc_day(F.col("publish_time")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("lateness_seconds") > F.lit(threshold_seconds)).alias("late"),
        )
        .withColumn("late_share", F.col("late") / F.col("messages"))
    )


def payload_size_histogram(topic: DataFrame) -> DataFrame:
    """Payload sizes in powers of two: bucket floor(log2(bytes)), -1 for empty payloads."""
    size = F.octet_length(F.col("value")).cast("bigint")
    # floor(log2(n)) computed exactly as the bit length of n minus one.
    bucket = F.when(size == 0, F.lit(-1)).otherwise(F.length(F.bin(size)) - 1).cast("int")
    return (
        topic.select(size.alias("size"), bucket.alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("payloads"), F.sum("size").alias("total_bytes"))
        .select(
            "bucket",
            F.when(F.col("bucket") < 0, F.lit(0)).otherwise(F.expr("shiftleft(1L, bucket)")).cast("bigint").alias("min_bytes"),
            "payloads",
            "total_bytes",
        )
    )


PAYLOAD_SIZE_HISTOGRAM_SQL = """
SELECT bucket, CASE WHEN bucket < 0 THEN 0 ELSE CAST(1 AS BIGINT) << bucket END AS min_bytes,
       COUNT(*) AS payloads, CAST(SUM(size) AS BIGINT) AS total_bytes
FROM (SELECT octet_length(value) AS size,
             CASE WHEN octet_length(value) = 0 THEN -1 ELSE CAST(floor(log2(octet_length(value))) AS INTEGER) END AS bucket
      FROM topic_messages)
GROUP BY bucket
"""


def field_type_profile(topic: DataFrame) -> DataFrame:
    """JSON type of each expected field's last value, over object payloads.

    Numbers are split into ``integer`` (written without fraction or exponent)
    and ``number``.
    """
    fields = payload_fields(topic).where(F.col("_ep_is_object"))
    rows = fields.select(
        *[
            F.when(kind_of(name) != "number", kind_of(name))
            .when(written_number(F.col(_TEXT), name, value_of(name)).rlike("[.eE]"), F.lit("number"))
            .otherwise(F.lit("integer"))
            .alias(name)
            for name in FIELDS
        ]
    )
    pairs = F.explode(
        F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("json_type")) for name in FIELDS])
    )
    return (
        rows.select(pairs.alias("p"))
        .groupBy(F.col("p.field").alias("field"), F.col("p.json_type").alias("json_type"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def unexpected_payload_keys(topic: DataFrame) -> DataFrame:
    """Top-level keys other than the four expected fields, with rows and distinct ids holding them."""
    fields = payload_fields(topic).where(F.col("_ep_is_object"))
    keys = F.map_keys(F.try_variant_get(F.col(_DOC), ROOT, "map<string,variant>"))
    return (
        fields.select("message_id", F.explode(keys).alias("field_name"))
        .where(~F.col("field_name").isin(*EXPECTED_KEYS))
        .groupBy("field_name")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("message_id").alias("distinct_messages"))
    )


def archive_topic_reconciliation(raw_archive: DataFrame, topic: DataFrame) -> DataFrame:
    """Per hour: archived bodies versus distinct messages published, and the difference.

    Both sides are reduced to hourly counts before the (full outer) join.
    """
    archived = raw_archive.groupBy(F.date_trunc("hour", F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("archived")
    )
    published = topic.groupBy(F.date_trunc("hour", F.col("publish_time")).alias("hour")).agg(
        F.count_distinct("message_id").alias("published")
    )
    joined = archived.join(published, "hour", "full_outer")
    a = F.coalesce(F.col("archived"), F.lit(0)).cast("bigint")
    p = F.coalesce(F.col("published"), F.lit(0)).cast("bigint")
    return joined.select("hour", a.alias("archived"), p.alias("published"), (a - p).alias("difference"))


ARCHIVE_TOPIC_RECONCILIATION_SQL = """
WITH a AS (SELECT timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour, COUNT(*) AS archived
           FROM raw_archive GROUP BY 1),
     p AS (SELECT timezone('UTC', date_trunc('hour', timezone('UTC', publish_time))) AS hour,
                  COUNT(DISTINCT message_id) AS published
           FROM topic_messages GROUP BY 1)
SELECT COALESCE(a.hour, p.hour) AS hour, COALESCE(archived, 0) AS archived, COALESCE(published, 0) AS published,
       COALESCE(archived, 0) - COALESCE(published, 0) AS difference
FROM a FULL OUTER JOIN p ON a.hour = p.hour
"""
