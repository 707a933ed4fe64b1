"""Named queries over topic deliveries and the raw archive, and the batch parse job."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe.operators import sketches
from eventpipe.operators import topic_reports as tr
from eventpipe.operators.optional_fields import OPTIONAL_FIELDS, optional_fields
from eventpipe.operators.publish_reports import client_error_report, publish_reconciliation
from eventpipe.operators.records import classify, error_rows, repair_message_key, valid_rows
from eventpipe.plans.jobs import parse_by_hour, rows_by_hour, run_parse, run_parse_by_hour
from eventpipe.plans.workspace import load, open_workspace
from eventpipe.sources.tables import add_columns, append, read_table
from eventpipe.sources.topic import publish, read_topic
from eventpipe.schemas import TOPIC


def route_records_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery's parse outcome: null for a good record, else the first rule broken."""
    return tr.route_records(load(spark, folder, "topic_messages"))


def validate_utf8_query(spark: SparkSession, folder: str) -> DataFrame:
    """UTF-8 check and decoded text per delivery."""
    return tr.validate_utf8(load(spark, folder, "topic_messages"))


def coerce_numbers_query(spark: SparkSession, folder: str) -> DataFrame:
    """The two number fields converted as the parser does; failures are null."""
    return tr.coerce_numbers(load(spark, folder, "topic_messages"))


def coerce_timestamps_query(spark: SparkSession, folder: str) -> DataFrame:
    """Event time converted from its several shapes, with a flag for unreadable values."""
    return tr.coerce_timestamps(load(spark, folder, "topic_messages"))


def parse_messages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Typed message rows of good deliveries, with the delivery id."""
    return valid_rows(classify(load(spark, folder, "topic_messages")), keep=("message_id",))


def parse_errors_query(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-letter rows of bad deliveries: id, code, text and processing time."""
    return error_rows(classify(load(spark, folder, "topic_messages")), keep=("message_id",), with_code=True).select(
        "message_id", "error_code", "err_message", "timestamp"
    )


def route_counts_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Records read, good and dead-lettered over the whole topic table, in one batch pass."""
    from eventpipe.operators.records import outcome_counts

    return classify(load(spark, folder, "topic_messages")).agg(*outcome_counts())


def dedup_topic_batch_query(spark: SparkSession, folder: str) -> DataFrame:
    """The exactly-once view of the topic: one row per message id."""
    return tr.dedup_deliveries(load(spark, folder, "topic_messages"))


def duplicate_deliveries_query(spark: SparkSession, folder: str) -> DataFrame:
    """Message ids delivered more than once, with their delivery counts."""
    return tr.duplicate_deliveries(load(spark, folder, "topic_messages"))


def hourly_topic_error_rate_query(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly share of distinct messages that fail parsing."""
    return tr.hourly_topic_error_rate(load(spark, folder, "topic_messages"))


def error_code_daily_query(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct failed messages per day and error code."""
    return tr.error_code_daily(load(spark, folder, "topic_messages"))


def error_spike_hours_query(spark: SparkSession, folder: str) -> DataFrame:
    """Hours whose failures jump above three times the previous day's hourly mean."""
    return tr.error_spike_hours(load(spark, folder, "topic_messages"))


def event_lateness_query(spark: SparkSession, folder: str) -> DataFrame:
    """How far each good message's event time lags its publish time."""
    return tr.event_lateness(load(spark, folder, "topic_messages"))


def late_event_share_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the share of good messages published more than an hour after their event time."""
    return tr.late_event_share(tr.event_lateness(load(spark, folder, "topic_messages")))


def approx_lateness_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly median and p99 lateness of good messages, from quantile sketches."""
    return sketches.lateness_quantiles(tr.event_lateness(load(spark, folder, "topic_messages")))


def payload_size_histogram_query(spark: SparkSession, folder: str) -> DataFrame:
    """Payload sizes in power-of-two buckets."""
    return tr.payload_size_histogram(load(spark, folder, "topic_messages"))


def field_type_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    """JSON type of each expected field across object payloads."""
    return tr.field_type_profile(load(spark, folder, "topic_messages"))


def unexpected_payload_keys_query(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level payload keys outside the four expected fields."""
    return tr.unexpected_payload_keys(load(spark, folder, "topic_messages"))


def archive_topic_reconciliation_query(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly archived bodies versus distinct published messages."""
    return tr.archive_topic_reconciliation(load(spark, folder, "raw_archive"), load(spark, folder, "topic_messages"))


def parse_raw_archive_query(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill: parse archived bodies directly into typed rows, skipping the topic."""
    archive = load(spark, folder, "raw_archive").select(F.col("timestamp").alias("archived_at"), "raw")
    classified = classify(archive, value="raw", is_text=True)
    return valid_rows(classified, keep=("archived_at",))


def republish_raw_archive_query(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every archived body as UTF-8 bytes to a new topic folder and read the folder back."""
    ws = open_workspace(spark, "republish", ())
    topic = ws.folder("topic")
    publish(load(spark, folder, "raw_archive"), topic, value="raw")
    return read_topic(spark, topic, TOPIC)


def parse_topic_batch_query(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the topic backlog in one batch parse run; return the rows it added to messages.

    A rerun with the same run id would replace the run's own rows.
    """
    ws = open_workspace(spark, "parse_batch", ("messages", "errors", "parse_metrics"))
    topic = load(spark, folder, "topic_messages")
    return run_parse(
        topic, ws.tables["messages"], ws.tables["errors"], uuid.uuid4().hex, metrics_table=ws.tables["parse_metrics"]
    )


def reparse_repaired_hours_query(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every hour, mend a known producer bug, and parse the hours again in place of the first runs.

    Per hour: the rows that both tables then hold, and the deliveries that the repair brought back.
    """
    ws = open_workspace(spark, "reparse", ("messages", "errors"))
    messages, errors = ws.tables["messages"], ws.tables["errors"]
    topic = load(spark, folder, "topic_messages")
    parsed = parse_by_hour(topic).persist(StorageLevel.MEMORY_AND_DISK)
    # The repair changes only malformed payloads, so all others keep their outcome.
    is_malformed = F.col("error_code").eqNullSafe("malformed_json")
    mended = parse_by_hour(repair_message_key(parsed.where(is_malformed).select("publish_time", "value")))
    mended = mended.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run_parse_by_hour(parsed, messages, errors)
        rows_by_hour(spark, messages).write.parquet(ws.folder("first_round"))
        run_parse_by_hour(parsed.where(~is_malformed).unionByName(mended), messages, errors)
    finally:
        mended.unpersist()
        parsed.unpersist()
    counts = {
        "messages": rows_by_hour(spark, messages),
        "errors": rows_by_hour(spark, errors),
        "before": spark.read.schema("hour timestamp, rows long").parquet(ws.folder("first_round")),
    }
    tables = [rows.withColumn("counted", F.lit(name)) for name, rows in counts.items()]
    found = {name: F.coalesce(F.sum(F.when(F.col("counted") == name, F.col("rows"))), F.lit(0)) for name in counts}
    return reduce(DataFrame.unionByName, tables).groupBy("hour").agg(
        found["messages"].alias("messages"),
        found["errors"].alias("errors"),
        # The repair changes only payloads that were bad, so no message was lost.
        (found["messages"] - found["before"]).alias("repaired"),
    )


def replay_topic_since(spark: SparkSession, folder: str, since: dt.datetime | None = None) -> DataFrame:
    """Reprocess deliveries published at or after ``since``; dead letters go to ``errors``.

    Without ``since`` the whole topic is replayed (the earliest instant).
    Returns the good rows with their message ids.
    """
    ws = open_workspace(spark, "replay", ("errors",))
    topic = load(spark, folder, "topic_messages")
    if since is not None:
        topic = topic.where(F.col("publish_time") >= F.lit(since).cast("timestamp"))
    classified = classify(topic)
    append(error_rows(classified), ws.tables["errors"], uuid.uuid4().hex)
    return valid_rows(classified, keep=("message_id",))


def replay_topic_since_query(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the whole topic (``since`` before the first publish time)."""
    return replay_topic_since(spark, folder, dt.datetime(1970, 1, 1))


def hourly_volume_forecast_query(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next day's hourly message volume from topic publish history."""
    from eventpipe.operators.forecast import hourly_volume_forecast

    return hourly_volume_forecast(load(spark, folder, "topic_messages"))


def publish_reconciliation_query(spark: SparkSession, folder: str) -> DataFrame:
    """Messages lost after a confirmed publish, never logged, or delivered without a confirmation."""
    return publish_reconciliation(load(spark, folder, "publishes"), load(spark, folder, "topic_messages"))


def client_error_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """For each client, how many of its messages fail parsing and why."""
    return client_error_report(load(spark, folder, "publishes"), load(spark, folder, "topic_messages"))


def evolve_messages_schema(spark: SparkSession, folder: str, switch: dt.datetime) -> DataFrame:
    """Parse deliveries before ``switch`` into the four columns, widen the table, and parse the rest with optional fields."""
    ws = open_workspace(spark, "evolve", ("messages", "errors"))
    messages, errors = ws.tables["messages"], ws.tables["errors"]
    topic = load(spark, folder, "topic_messages")
    is_old = F.col("publish_time") < F.lit(switch).cast("timestamp")
    run_parse(topic.where(is_old), messages, errors, "before")
    add_columns(spark, messages, OPTIONAL_FIELDS)
    run_parse(topic.where(~is_old), messages, errors, "after", fields=optional_fields())
    return read_table(spark, messages)


def evolve_messages_schema_query(spark: SparkSession, folder: str) -> DataFrame:
    """Messages with the optional fields of newer producers from 2026-03-16 on."""
    return evolve_messages_schema(spark, folder, dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc))
