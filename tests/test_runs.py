"""Stored runs that are repeated, merged and followed, on small tables that the tests build."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from eventpipe.operators.records import classify, repair_message_key
from eventpipe.plans.jobs import rows_by_hour, run_parse_by_hour
from eventpipe.plans.message_queries import compact_messages_query
from eventpipe.plans.topic_queries import reparse_repaired_hours_query
from eventpipe.plans.workspace import open_workspace
from eventpipe.schemas import MESSAGES, TOPIC
from eventpipe.sources import runs
from eventpipe.sources.landed import read_landed
from eventpipe.sources.runs import compact, replace_runs
from eventpipe.sources.tables import append, read_table, rows_of_write
from eventpipe.sources.topic import publish, subscribe
from eventpipe.streaming import jobs
from eventpipe.streaming.batches import drain

NOON = dt.datetime(2026, 3, 2, 12)


def payload(name: str, number: int, time: str) -> str:
    """A payload made up for these tests."""
    return f'{{"message": "{name}", "number_int": {number}, "number_float": 1.5, "timestamp": {time}}}'


def deliveries(spark, rows):
    rows = [(i, time, value.encode() if isinstance(value, str) else value) for i, (time, value) in enumerate(rows)]
    return spark.createDataFrame(rows, "message_id long, publish_time timestamp, value binary")


@pytest.fixture
def flow(spark):
    return open_workspace(spark, "runs", ("messages", "errors", "enriched", "daily_totals"))


def test_totals_and_enriched_rows_follow_a_parse_that_is_stopped_between_its_writes(spark, flow):
    topic, tables = flow.folder("topic"), flow.tables
    biggest = 2**63 - 1
    first = [payload("a", biggest, '"2026-03-02 10:00:00"'), payload("b", biggest, '"2026-03-02"'), "no json"]
    publish(deliveries(spark, [(NOON, value) for value in first]), topic)

    def stop(batch_id):
        raise RuntimeError("stopped between the two writes")

    def parse(after_messages=None):
        stream = subscribe(spark, topic, TOPIC)
        drain(jobs.start_parse(stream, tables["messages"], tables["errors"], flow.checkpoint("parse"), after_messages=after_messages))

    def follow():
        drain(
            jobs.start_daily_totals(spark, tables["messages"], tables["daily_totals"], flow.checkpoint("totals")),
            jobs.start_enrich_runs(spark, tables["messages"], tables["enriched"], flow.checkpoint("enrich")),
        )
        return sorted(map(tuple, jobs.read_daily_totals(spark, tables["daily_totals"]).collect()), key=repr)

    with pytest.raises(StreamingQueryException):
        parse(stop)
    day = (dt.date(2026, 3, 2), 2, Decimal(2 * biggest), dt.datetime(2026, 3, 2, 10))
    assert follow() == [day]
    parse()
    assert follow() == follow() == [day]
    publish(deliveries(spark, [(NOON, payload("c", 1, "null")), (NOON, payload("d", 2, '"1999-01-01"'))]), topic)
    parse()
    old = dt.datetime(1999, 1, 1)
    assert follow() == [(None, 1, Decimal(1), None), (old.date(), 1, Decimal(2), old), day]
    assert sorted(row.message for row in read_table(spark, tables["enriched"]).collect()) == ["a", "b", "c", "d"]
    assert read_table(spark, tables["errors"]).count() == 1


def test_hours_parsed_again_replace_their_rows_also_where_none_remain(spark, flow):
    good = payload("a", 1, '"2026-03-02"')
    broken = good.replace('"message":', '"message" \n,')
    later = NOON + dt.timedelta(hours=1, minutes=59)
    topic = deliveries(spark, [(NOON, broken), (NOON, broken), (later, good), (later, "{}"), (later, b"\xff" + broken.encode())])
    messages, errors = flow.tables["messages"], flow.tables["errors"]
    run_parse_by_hour(topic, messages, errors)
    assert [tuple(row) for row in rows_by_hour(spark, messages).collect()] == [(dt.datetime(2026, 3, 2, 13), 1)]
    compact(spark, errors)
    run_parse_by_hour(repair_message_key(topic.where(F.col("publish_time") == NOON)), messages, errors)
    assert sorted(map(tuple, rows_by_hour(spark, messages).collect())) == [(NOON, 2), (dt.datetime(2026, 3, 2, 13), 1)]
    assert [tuple(row) for row in rows_by_hour(spark, errors).collect()] == [(dt.datetime(2026, 3, 2, 13), 2)]


def test_the_repair_leaves_other_payloads_alone(spark):
    values = ['{"message": "a"}', '{ "Message", "a"}', ' {"message", 1}', '{"message" , "x", "message", 2}', "", b"\xff{"]
    found = [bytes(row.value) for row in repair_message_key(deliveries(spark, [(NOON, value) for value in values])).collect()]
    values[3] = '{"message" : "x", "message", 2}'
    assert found == [value.encode() if isinstance(value, str) else value for value in values]


def test_reparsed_hours_add_up_to_all_deliveries(spark, tmp_path):
    good = payload("a", 1, '"2026-03-02"')
    rows = [(NOON + dt.timedelta(minutes=25 * i), [good, good.replace(":", ",", 1), "x"][i % 3]) for i in range(12)]
    deliveries(spark, rows).write.parquet(f"{tmp_path}/topic_messages.parquet")
    expected = {}
    for time, value in rows:
        hour = expected.setdefault(time.replace(minute=0), [0, 0, 0])
        hour[value == "x"] += 1
        hour[2] += value not in (good, "x")
    found = reparse_repaired_hours_query(spark, str(tmp_path)).collect()
    assert {row.hour: [row.messages, row.errors, row.repaired] for row in found} == expected


def stored(spark, table):
    return sorted((repr(tuple(row)) for row in read_table(spark, table).collect()))


def fill(spark, table, n_runs=6):
    rows = [(f"m{i % 7}", i, float("nan") if i % 5 == 0 else i / 3, None if i % 4 == 0 else NOON, f"it's {i % n_runs}") for i in range(60)]
    df = spark.createDataFrame(rows, "message string, number_int long, number_float double, timestamp timestamp, run string")
    replace_runs(df, table, "run", [f"it's {i}" for i in range(n_runs)])
    return df


@pytest.mark.parametrize("steps", [0, 1, 2, 3])
def test_a_merge_stopped_anywhere_loses_and_repeats_no_row(spark, flow, monkeypatch, steps):
    table = flow.tables["messages"]
    df = fill(spark, table)
    before = stored(spark, table)
    compact(spark, table)
    # Two runs are repeated, one with other rows, and a new one comes in; the next merge then writes two partitions.
    append(df.where("run = 'it''s 1'"), table, "it's 1")
    append(df.where("run = 'it''s 2'").limit(3), table, "it's 2")
    append(df.where("run = 'it''s 2'").limit(7), table, "new")
    changed = stored(spark, table)
    assert len(changed) == len(before)

    done = []

    def stop(name):
        done.append(name)
        if len(done) > steps:
            raise RuntimeError("stopped part way")
        return original(name)

    original = runs.partition_of
    with monkeypatch.context() as patch:
        patch.setattr(runs, "partition_of", stop)
        with pytest.raises(RuntimeError, match="part way"):
            compact(spark, table)
    assert stored(spark, table) == changed
    append(df.where("run = 'it''s 2'"), table, "it's 2")
    append(df.limit(0), table, "new")
    assert stored(spark, table) == before
    compact(spark, table)
    assert stored(spark, table) == before
    assert rows_of_write(spark, table, "it's 2").count() == 10


def test_merged_tables_have_few_files_and_keep_their_runs(spark, flow):
    table = flow.tables["messages"]
    df = fill(spark, table, 30)
    before, files = stored(spark, table), len(spark.table(table).inputFiles())
    compact(spark, table)
    compact(spark, table)
    assert stored(spark, table) == before and len(spark.table(table).inputFiles()) == 1 < files
    append(df.where("run = 'it''s 7'"), table, "it's 7")
    assert stored(spark, table) == before
    append(df.limit(0), table, "it's 7")
    assert len(stored(spark, table)) == len(before) - 2


def test_the_merged_table_equals_its_input(spark, odd):
    found = compact_messages_query(spark, odd).groupBy(MESSAGES.names).count()
    expected = read_landed(spark, odd, "messages").groupBy(MESSAGES.names).count()
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_a_large_run_is_sorted_by_several_tasks(spark):
    rows = spark.range(1000).withColumn(runs.WRITE_ID, F.lit("large"))
    dealt = runs._by_partition(rows, {"large": 4_800_000})
    assert dealt.select(F.spark_partition_id()).distinct().count() > 1


def test_each_file_of_a_large_run_has_a_task_of_its_own(spark):
    names = F.when(F.col("id") % 2 == 0, "even").otherwise("odd")
    rows = spark.range(20_000).withColumn(runs.WRITE_ID, names)
    dealt = runs._by_partition(rows, {"even": 5_000_000, "odd": 5_000_000, "small": 7})
    tasks = dealt.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.count_distinct(runs.WRITE_ID).alias("names")).collect()
    assert len(tasks) == 10 and all(task["n"] < 2_400 and task["names"] == 1 for task in tasks)


def test_only_malformed_payloads_are_parsed_again(spark, tmp_path, monkeypatch):
    good = payload("a", 1, '"2026-03-02"')
    broken = good.replace(":", ",", 1)
    rows = [(NOON, value) for value in (good, good, broken, broken, "x", "", "{}", None, b"\xff" + broken.encode())]
    deliveries(spark, rows).write.parquet(f"{tmp_path}/topic_messages.parquet")
    parsed = []
    monkeypatch.setattr("eventpipe.plans.jobs.classify", lambda topic, **options: parsed.append(topic) or classify(topic, **options))
    assert [tuple(row) for row in reparse_repaired_hours_query(spark, str(tmp_path)).collect()] == [(NOON, 4, 5, 2)]
    # Both broken ones, "x", the empty and the missing payload.
    assert [topic.count() for topic in parsed] == [9, 5]
