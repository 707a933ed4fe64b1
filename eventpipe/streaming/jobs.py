"""The flow's jobs as streams: parse, ingest and incremental enrich.

Each job checks its destination tables before it starts and never creates
them, restarts from its checkpoint without losing or repeating rows, and
writes through replay-safe micro-batches (see ``batches``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventpipe.operators.enrich import with_sum
from eventpipe.operators.message_reports import utc_day
from eventpipe.operators.records import classify, error_rows, valid_rows
from eventpipe.operators.requests import archive_rows, gate
from eventpipe.plans.jobs import record_counts
from eventpipe.sources.runs import follow_runs, log_runs, replace_runs, run_rows
from eventpipe.sources.tables import RUN_ID, append, read_table
from eventpipe.sources.topic import publish_stream
from eventpipe.streaming.batches import start_batches


def _require_tables(stream: DataFrame, *tables: str | None) -> None:
    catalog = stream.sparkSession.catalog
    for table in tables:
        if table and not catalog.tableExists(table):
            raise RuntimeError(f"destination table {table} does not exist")


def start_parse(
    stream: DataFrame,
    messages_table: str,
    errors_table: str,
    checkpoint: str,
    trigger: dict | None = None,
    now: Column | dt.datetime | None = None,
    metrics_table: str | None = None,
    after_messages: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Parse a payload stream into ``messages`` and ``errors``.

    ``stream`` needs a ``value`` column (payload bytes).  Each micro-batch is
    classified once (persisted), good rows are appended to ``messages``, dead
    letters to ``errors`` with the batch's processing time, and the batch's
    read/good/error counts to ``metrics_table`` when given.
    ``after_messages(batch_id)`` runs between the two table writes.  The batch is
    named in the run log of ``messages``, for streams that follow the table.
    """
    _require_tables(stream, messages_table, errors_table, metrics_table)

    def write(batch: DataFrame, write_id: str, batch_id: int) -> None:
        classified = classify(batch).drop("value").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            append(valid_rows(classified), messages_table, write_id)
            log_runs(batch.sparkSession, messages_table, [write_id])
            if after_messages is not None:
                after_messages(batch_id)
            append(error_rows(classified, now), errors_table, write_id)
            record_counts(classified, write_id, metrics_table)
        finally:
            classified.unpersist()

    return start_batches(stream.select("value"), checkpoint, write, trigger, name=None)


def start_parse_once_per_id(
    stream: DataFrame,
    messages_table: str,
    errors_table: str,
    checkpoint: str,
    trigger: dict | None = None,
    now: Column | dt.datetime | None = None,
    retention: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Parse a delivery stream so each ``message_id`` is processed once.

    Redelivered copies are dropped by streaming deduplication on
    ``message_id`` before parsing (see ``dedup_deliveries``), so distinct ids
    with identical payloads still give two rows.
    """
    from eventpipe.streaming.reports import dedup_deliveries

    _require_tables(stream, messages_table, errors_table)
    unique = dedup_deliveries(stream, retention)

    def write(batch: DataFrame, write_id: str, batch_id: int) -> None:
        classified = classify(batch).drop("value").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            append(valid_rows(classified), messages_table, write_id)
            append(error_rows(classified, now), errors_table, write_id)
        finally:
            classified.unpersist()

    return start_batches(unique, checkpoint, write, trigger, state_partitions=state_partitions)


def start_ingest(
    requests: DataFrame,
    raw_table: str,
    topic_folder: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Gate a request stream; archive accepted bodies and publish them.

    Two queries share the gated stream: one appends archive rows to
    ``raw`` through replay-safe batches, the other publishes the same raw
    text through Spark's checkpointed file sink, which never rewrites files
    in the topic folder.  They advance independently and converge.
    """
    _require_tables(requests, raw_table)
    root = checkpoint.rstrip("/")
    archived = archive_rows(gate(requests))

    def write(batch: DataFrame, write_id: str, batch_id: int) -> None:
        append(batch, raw_table, write_id)

    archive = start_batches(archived, f"{root}/archive", write, trigger)
    published = publish_stream(archived, topic_folder, f"{root}/publish", value="raw", trigger=trigger)
    return archive, published


def start_enrich(stream: DataFrame, enriched_table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each new ``messages`` row with ``sum`` to ``enriched`` exactly once."""
    _require_tables(stream, enriched_table)

    def write(batch: DataFrame, write_id: str, batch_id: int) -> None:
        append(with_sum(batch), enriched_table, write_id)

    return start_batches(stream, checkpoint, write, trigger)


def _start_follower(
    spark: SparkSession,
    source: str,
    target: str,
    derive: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    trigger: dict | None,
) -> StreamingQuery:
    """Keep ``target`` equal to ``derive`` of each run of ``source``, run by run, as runs are stored or replaced."""

    def write(batch: DataFrame, write_id: str, batch_id: int) -> None:
        runs = [row["run"] for row in batch.distinct().collect()]
        if runs:
            derived = derive(run_rows(batch.sparkSession, source, runs)).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                replace_runs(derived, target, RUN_ID, runs)
            finally:
                derived.unpersist()

    log = follow_runs(spark, source)
    _require_tables(log, source, target)
    return start_batches(log, checkpoint, write, trigger)


def start_enrich_runs(
    spark: SparkSession, messages_table: str, enriched_table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Follow ``messages``: keep each of its runs, with ``sum``, as the same run of ``enriched``."""
    return _start_follower(spark, messages_table, enriched_table, with_sum, checkpoint, trigger)


def start_daily_totals(
    spark: SparkSession, messages_table: str, totals_table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Follow ``messages``: keep the totals of each of its runs per event day (see :func:`read_daily_totals`).

    A run that is stored again replaces its own totals, so it is never counted twice.
    """

    def totals(rows: DataFrame) -> DataFrame:
        return rows.groupBy(RUN_ID, utc_day(F.col("timestamp")).alias("day")).agg(
            F.count("*").alias("messages"),
            F.sum(F.col("number_int").cast("decimal(38,0)")).alias("int_total"),
            F.max("timestamp").alias("last_event"),
        )

    return _start_follower(spark, messages_table, totals_table, totals, checkpoint, trigger)


def read_daily_totals(spark: SparkSession, totals_table: str) -> DataFrame:
    """``(day, messages, int_total, last_event)`` over all runs; messages without an event time are one null day."""
    return read_table(spark, totals_table).groupBy("day").agg(
        F.sum("messages").alias("messages"),
        F.sum("int_total").cast("decimal(38,0)").alias("int_total"),
        F.max("last_event").alias("last_event"),
    )
