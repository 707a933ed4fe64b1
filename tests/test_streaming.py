"""Stream jobs: equal to batch results, and safe to stop and restart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from eventpipe.operators.records import classify, valid_rows
from eventpipe.plans.workspace import open_workspace
from eventpipe.schemas import TOPIC_MESSAGES
from eventpipe.sources.landed import read_landed
from eventpipe.sources.tables import read_table
from eventpipe.sources.topic import subscribe
from eventpipe.streaming import jobs, reports
from eventpipe.streaming.batches import drain

FILES = 4


@pytest.fixture(scope="module")
def topic_sample(spark, odd):
    """A slice of the odd topic table, with redeliveries, in several files."""
    rows = read_landed(spark, odd, "topic_messages").where(F.col("message_id") % 7 < 2)
    return rows


def _topic_folder(spark, ws, rows):
    folder = ws.folder("topic")
    rows.repartitionByRange(FILES, "publish_time").write.mode("append").parquet(folder)
    return folder


def _messages_multiset(df):
    return sorted(repr((r.message, r.number_int, r.number_float, r.timestamp)) for r in df.collect())


def test_parse_stream_equals_batch_and_survives_a_stop_between_writes(spark, topic_sample):
    ws = open_workspace(spark, "stream_resume", ("messages", "errors", "parse_metrics"))
    folder = _topic_folder(spark, ws, topic_sample)
    checkpoint = ws.checkpoint("parse")

    def stop_at_batch_one(batch_id):
        if batch_id == 1:
            raise RuntimeError("stopped on purpose between the two writes")

    def start(hook=None):
        return jobs.start_parse(
            subscribe(spark, folder, TOPIC_MESSAGES, 1),
            ws.tables["messages"],
            ws.tables["errors"],
            checkpoint,
            metrics_table=ws.tables["parse_metrics"],
            after_messages=hook,
        )

    with pytest.raises(StreamingQueryException):
        drain(start(stop_at_batch_one))
    drain(start())
    drain(start())  # a restart with nothing new adds nothing

    batch = classify(topic_sample)
    expected_good = valid_rows(batch)
    assert _messages_multiset(read_table(spark, ws.tables["messages"])) == _messages_multiset(expected_good)
    assert read_table(spark, ws.tables["errors"]).count() == batch.where("error_code IS NOT NULL").count()
    metrics = read_table(spark, ws.tables["parse_metrics"]).agg(F.sum("records"), F.sum("good"), F.sum("errors")).first()
    assert tuple(metrics) == (topic_sample.count(), expected_good.count(), batch.where("error_code IS NOT NULL").count())


def test_second_stream_with_new_checkpoint_keeps_earlier_rows(spark, topic_sample):
    ws = open_workspace(spark, "two_streams", ("messages", "errors"))
    folder = _topic_folder(spark, ws, topic_sample)
    for name in ("first", "second"):
        drain(jobs.start_parse(subscribe(spark, folder, TOPIC_MESSAGES, 2), ws.tables["messages"], ws.tables["errors"], ws.checkpoint(name)))
    assert read_table(spark, ws.tables["messages"]).count() == 2 * valid_rows(classify(topic_sample)).count()


def test_parse_stream_fails_without_tables(spark, topic_sample):
    ws = open_workspace(spark, "no_tables", ())
    folder = _topic_folder(spark, ws, topic_sample)
    with pytest.raises(RuntimeError, match="does not exist"):
        jobs.start_parse(subscribe(spark, folder, TOPIC_MESSAGES), f"{ws.database}.messages", f"{ws.database}.errors", ws.checkpoint("x"))
    assert not spark.catalog.tableExists(f"{ws.database}.messages")


def test_dedup_stream_across_batches_and_restart(spark):
    ws = open_workspace(spark, "dedup", ("messages", "errors"))
    t = dt.datetime(2026, 3, 2, 10, 0, 0)
    value = b'{"message": "m", "number_int": 1, "number_float": 2.0, "timestamp": null}'
    rows = [(i, t + dt.timedelta(seconds=i), value) for i in range(10)]
    folder = ws.folder("topic")
    first = spark.createDataFrame(rows, TOPIC_MESSAGES)
    # Redeliveries of ids 0..4 land later, in separate files, out of publish order.
    again = spark.createDataFrame(list(reversed(rows[:5])), TOPIC_MESSAGES)
    first.coalesce(1).write.parquet(folder)
    drain(jobs.start_parse_once_per_id(subscribe(spark, folder, TOPIC_MESSAGES, 1), ws.tables["messages"], ws.tables["errors"], ws.checkpoint("p")))
    again.repartition(2).write.mode("append").parquet(folder)
    drain(jobs.start_parse_once_per_id(subscribe(spark, folder, TOPIC_MESSAGES, 1), ws.tables["messages"], ws.tables["errors"], ws.checkpoint("p")))
    # Ten distinct ids with identical payloads: ten rows, none repeated.
    assert read_table(spark, ws.tables["messages"]).count() == 10


def test_complete_mode_counts_equal_batch(spark, topic_sample):
    from eventpipe.streaming.batches import start_batches
    from eventpipe.sources.tables import append, create_table

    ws = open_workspace(spark, "counts", ())
    folder = _topic_folder(spark, ws, topic_sample)
    stream = reports.error_counts(subscribe(spark, folder, TOPIC_MESSAGES, 1))
    table = create_table(spark, ws.database, "counts", stream.schema)
    drain(start_batches(stream, ws.checkpoint("c"), lambda b, w, i: append(b, table, "current"), output_mode="complete"))
    got = {r.error_code: r.records for r in read_table(spark, table).collect()}
    expected = {
        r.error_code: r["count"]
        for r in classify(topic_sample).where("error_code IS NOT NULL").groupBy("error_code").count().collect()
    }
    assert got == expected
