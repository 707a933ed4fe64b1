"""Named stream queries: each runs a stream to the end of its input and returns a table.

Sources are the landed tables' own files.  Streams use ``availableNow``
triggers: they drain what is there and stop, like a scheduled run.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe.operators.requests import request_status
from eventpipe.operators.latest_state import create_state_table, merge_latest, read_state
from eventpipe.plans.workspace import Workspace, load, open_workspace
from eventpipe.schemas import REQUEST_STATUS, TOPIC, TOPIC_MESSAGES
from eventpipe.sources.landed import stream_landed
from eventpipe.sources.tables import append, create_table, read_table
from eventpipe.sources.topic import publish, publish_by_day, subscribe
from eventpipe.streaming import jobs, reports
from eventpipe.streaming.batches import drain, start_batches


class InjectedStop(RuntimeError):
    """Raised on purpose to stop a stream part way through."""


def _result_table(ws: Workspace, name: str, schema: StructType) -> str:
    return create_table(ws.spark, ws.database, name, schema)


def _run_parse(ws: Workspace, stream: DataFrame, checkpoint: str, after_messages=None) -> None:
    query = jobs.start_parse(
        stream,
        ws.tables["messages"],
        ws.tables["errors"],
        checkpoint,
        metrics_table=ws.tables["parse_metrics"],
        after_messages=after_messages,
    )
    drain(query)


def parse_topic_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """Run the parse job as a stream over the topic; return the ``messages`` table."""
    ws = open_workspace(spark, "parse_stream", ("messages", "errors", "parse_metrics"))
    _run_parse(ws, stream_landed(ws.spark, folder, "topic_messages"), ws.checkpoint("parse"))
    return read_table(spark, ws.tables["messages"])


def stream_errors_query(spark: SparkSession, folder: str) -> DataFrame:
    """Run the parse job as a stream over the topic; return the dead-letter ``errors`` table."""
    ws = open_workspace(spark, "parse_stream_errors", ("messages", "errors", "parse_metrics"))
    _run_parse(ws, stream_landed(ws.spark, folder, "topic_messages"), ws.checkpoint("parse"))
    return read_table(spark, ws.tables["errors"])


def route_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Records read, good and dead-lettered: the sum of the parse stream's per-batch counts."""
    ws = open_workspace(spark, "route_counts", ("messages", "errors", "parse_metrics"))
    _run_parse(ws, stream_landed(ws.spark, folder, "topic_messages"), ws.checkpoint("parse"))
    metrics = read_table(spark, ws.tables["parse_metrics"])
    return metrics.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("records", "good", "errors")])


def parse_stream_resume_query(spark: SparkSession, folder: str, stop_batch: int = 0) -> DataFrame:
    """Stop the parse stream between its two table writes, restart it; nothing lost or repeated."""
    ws = open_workspace(spark, "parse_resume", ("messages", "errors", "parse_metrics"))
    topic = stream_landed(ws.spark, folder, "topic_messages")
    checkpoint = ws.checkpoint("parse")

    def stop_between_writes(batch_id: int) -> None:
        if batch_id == stop_batch:
            raise InjectedStop(f"stopped after the messages write of batch {batch_id}")

    try:
        _run_parse(ws, topic, checkpoint, after_messages=stop_between_writes)
    except StreamingQueryException:
        pass
    _run_parse(ws, topic, checkpoint)
    return read_table(spark, ws.tables["messages"])


def parse_topic_exactly_once_query(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the topic with redeliveries dropped first; run, then restart from the checkpoint."""
    ws = open_workspace(spark, "parse_once", ("messages", "errors"))
    topic = stream_landed(ws.spark, folder, "topic_messages")
    for _ in range(2):
        stream = topic
        query = jobs.start_parse_once_per_id(
            stream, ws.tables["messages"], ws.tables["errors"], ws.checkpoint("parse"), state_partitions=state_partitions(spark)
        )
        drain(query)
    return read_table(spark, ws.tables["messages"])


def dedup_deliveries_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly-once deliveries from an at-least-once stream: one row per message id."""
    ws = open_workspace(spark, "dedup_stream", ())
    table = _result_table(ws, "deliveries", TOPIC_MESSAGES)
    topic = stream_landed(ws.spark, folder, "topic_messages")

    def write(batch: DataFrame, write_id: str, batch_id: int) -> None:
        append(batch, table, write_id)

    for _ in range(2):
        stream = reports.dedup_deliveries(topic)
        drain(start_batches(stream, ws.checkpoint("dedup"), write, state_partitions=state_partitions(spark)))
    return read_table(spark, table)


def state_partitions(spark: SparkSession) -> int:
    """State-store partitions for the named stream queries: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def _complete_result(ws: Workspace, stream: DataFrame, name: str, checkpoint: str) -> DataFrame:
    """Run an aggregating stream in complete mode; keep its latest full result in a table."""
    table = _result_table(ws, name, stream.schema)

    def write(batch: DataFrame, write_id: str, batch_id: int) -> None:
        append(batch, table, "current")

    drain(start_batches(stream, checkpoint, write, output_mode="complete", state_partitions=state_partitions(ws.spark)))
    return read_table(ws.spark, table)


def stream_window_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly deliveries and failures over the topic stream, by publish time."""
    ws = open_workspace(spark, "window_counts", ())
    stream = reports.window_counts(stream_landed(ws.spark, folder, "topic_messages"))
    return _complete_result(ws, stream, "window_counts", ws.checkpoint("counts"))


def stream_error_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of failed deliveries per error code over the topic stream."""
    ws = open_workspace(spark, "error_counts", ())
    stream = reports.error_counts(stream_landed(ws.spark, folder, "topic_messages"))
    return _complete_result(ws, stream, "error_counts", ws.checkpoint("counts"))


def approx_distinct_payloads_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct payloads per publish day over the topic stream."""
    ws = open_workspace(spark, "distinct_payloads", ())
    stream = reports.approx_distinct_payloads(stream_landed(ws.spark, folder, "topic_messages"))
    return _complete_result(ws, stream, "distinct_payloads", ws.checkpoint("counts"))


def event_time_windows_stream_query(spark: SparkSession, folder: str, batch_bytes: int = 10 << 30) -> DataFrame:
    """Good messages per event-time hour, windows closed by a watermark.

    Messages are streamed by publish day.  Each batch writes the counts that it
    raised, so hours still open at the end of the input are reported too.
    """
    ws = open_workspace(spark, "event_windows", ())
    topic = ws.folder("topic")
    publish_by_day(load(spark, folder, "topic_messages"), topic, ws.folder("days"))
    stream = reports.event_time_windows(subscribe(spark, topic, TOPIC, max_bytes_per_trigger=batch_bytes))
    table = _result_table(ws, "event_windows", stream.schema)

    def write(batch: DataFrame, write_id: str, batch_id: int) -> None:
        append(batch, table, write_id)

    drain(start_batches(stream, ws.checkpoint("windows"), write, output_mode="update", state_partitions=state_partitions(spark)))
    return read_table(spark, table).groupBy("window_start", "window_end").agg(F.max("messages").alias("messages"))


def stream_request_status_query(spark: SparkSession, folder: str) -> DataFrame:
    """Status of each request as it lands, from the requests stream; restarted once."""
    ws = open_workspace(spark, "request_status", ())
    table = _result_table(ws, "request_status", REQUEST_STATUS)
    requests = stream_landed(spark, folder, "requests")

    def write(batch: DataFrame, write_id: str, batch_id: int) -> None:
        append(batch, table, write_id)

    for _ in range(2):
        stream = request_status(requests)
        drain(start_batches(stream, ws.checkpoint("status"), write))
    return read_table(spark, table)


def stream_upsert_latest_messages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the latest-state table current by merging each micro-batch of messages."""
    ws = open_workspace(spark, "stream_upsert", ())
    state = create_state_table(spark, f"`{ws.database}`.`latest`", ws.folder("latest"))
    messages = stream_landed(spark, folder, "messages")

    def write(batch: DataFrame, write_id: str, batch_id: int) -> None:
        merge_latest(batch, state)

    for _ in range(2):
        drain(start_batches(messages, ws.checkpoint("upsert"), write))
    return read_state(spark, state)


def enrich_incremental_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich messages as a stream: each row appended to ``enriched`` exactly once."""
    ws = open_workspace(spark, "enrich_stream", ("enriched",))
    messages = stream_landed(spark, folder, "messages")
    for _ in range(2):
        drain(jobs.start_enrich(messages, ws.tables["enriched"], ws.checkpoint("enrich")))
    return read_table(spark, ws.tables["enriched"])


def ingest_requests_stream_query(spark: SparkSession, folder: str) -> DataFrame:
    """Run ingest as a stream over landed requests; return the ``raw`` table."""
    ws = open_workspace(spark, "ingest_stream", ("raw",))
    requests = stream_landed(spark, folder, "requests")
    for _ in range(2):
        drain(*jobs.start_ingest(requests, ws.tables["raw"], ws.folder("topic"), ws.checkpoint("ingest")))
    return read_table(spark, ws.tables["raw"])


def continuous_request_flow_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, parse and enrich as chained streams from landed requests; return ``enriched``."""
    ws = open_workspace(spark, "flow_stream")
    requests = stream_landed(spark, folder, "requests")
    topic = ws.folder("topic")
    drain(*jobs.start_ingest(requests, ws.tables["raw"], topic, ws.checkpoint("ingest")))
    drain(
        jobs.start_parse(
            subscribe(spark, topic, TOPIC), ws.tables["messages"], ws.tables["errors"], ws.checkpoint("parse")
        )
    )
    drain(jobs.start_enrich_runs(spark, ws.tables["messages"], ws.tables["enriched"], ws.checkpoint("enrich")))
    return read_table(spark, ws.tables["enriched"])


def live_daily_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per event day, kept by a stream that follows the messages while another one still parses the topic."""
    ws = open_workspace(spark, "live_totals", ("messages", "errors", "parse_metrics", "daily_totals"))
    messages, totals = ws.tables["messages"], ws.tables["daily_totals"]
    follower = jobs.start_daily_totals(spark, messages, totals, ws.checkpoint("totals"), {"processingTime": "1 second"})
    try:
        _run_parse(ws, stream_landed(spark, folder, "topic_messages"), ws.checkpoint("parse"))
        follower.processAllAvailable()
    finally:
        follower.stop()
    return jobs.read_daily_totals(spark, totals)


def topic_roundtrip_query(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every delivery's bytes to a new topic folder and read it back as a stream."""
    ws = open_workspace(spark, "roundtrip", ())
    topic = ws.folder("topic")
    publish(load(spark, folder, "topic_messages"), topic)
    table = _result_table(ws, "roundtrip", TOPIC)

    def write(batch: DataFrame, write_id: str, batch_id: int) -> None:
        append(batch, table, write_id)

    drain(start_batches(subscribe(spark, topic, TOPIC), ws.checkpoint("read"), write))
    return read_table(spark, table)
