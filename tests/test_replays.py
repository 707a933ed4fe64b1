"""Reruns, replays and values at the edges of the parser's rules, on small literal inputs."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from eventpipe.operators.records import classify
from eventpipe.operators.requests import archive_rows, gate
from eventpipe.operators.topic_reports import field_type_profile
from eventpipe.plans.jobs import run_enrich, run_parse
from eventpipe.plans.workspace import open_workspace
from eventpipe.schemas import MESSAGES
from eventpipe.sources.export import export_ndjson
from eventpipe.sources.tables import append, read_table
from eventpipe.streaming.queries import event_time_windows_stream_query

# Payloads made up for these tests.
GOOD = '{"message": "a", "number_int": 1, "number_float": 2.5, "timestamp": "2026-03-02 10:00:00"}'
BAD = '{"message": "a", "number_int": "many"}'


def _topic(spark, *payloads):
    return spark.createDataFrame([(p.encode(),) for p in payloads], "value binary")


def test_a_rerun_without_errors_clears_the_runs_errors(spark):
    ws = open_workspace(spark, "rerun", ("messages", "errors"))
    args = (ws.tables["messages"], ws.tables["errors"])
    run_parse(_topic(spark, BAD), *args, "other")
    run_parse(_topic(spark, GOOD, BAD), *args, "run")
    run_parse(_topic(spark, GOOD), *args, "run")
    assert read_table(spark, ws.tables["errors"]).count() == 1
    assert read_table(spark, ws.tables["messages"]).count() == 1


def test_an_enrich_rerun_of_an_empty_source_clears_the_run(spark):
    ws = open_workspace(spark, "rerun_enrich", ("messages", "enriched"))
    row = spark.createDataFrame([("a", 1, 2.5, dt.datetime(2026, 3, 2))], MESSAGES)
    append(row, ws.tables["messages"], "it's one")
    args = (spark, ws.tables["messages"], ws.tables["enriched"], ws.folder("export"))
    assert run_enrich(*args, "run").count() == 1
    append(row.limit(0), ws.tables["messages"], "it's one")
    assert run_enrich(*args, "run").count() == 0


def test_a_partitioned_export_replaces_old_subfolders(spark, tmp_path):
    rows = spark.createDataFrame([(1, "x"), (2, "y")], "n int, day string")
    export_ndjson(rows, str(tmp_path / "out"), partition_by=("day",))
    export_ndjson(rows.where("n = 1"), str(tmp_path / "out"), partition_by=("day",))
    assert spark.read.json(str(tmp_path / "out")).count() == 1


@pytest.mark.parametrize(
    "old, new, code",
    [
        ("1,", '"12\\u2028",', "invalid_int"),
        ("1,", '"12\\u0085",', "invalid_int"),
        ("1,", "9.223372036854775808e18,", "invalid_int"),
        ("1,", "9223372036854775807,", None),
        ("2.5", '"1.5\\u2028"', "invalid_float"),
        ('"2026-03-02 10:00:00"', '"1700000000\\n"', "invalid_timestamp"),
    ],
)
def test_text_and_numbers_beyond_the_rules_fail(spark, old, new, code):
    assert classify(_topic(spark, GOOD.replace(old, new, 1))).first().error_code == code


def test_written_numbers_keep_sign_and_digits(spark):
    digits = "1234567890123456789012345678901234567890123"
    payload = GOOD.replace('"a"', digits).replace("2.5", "-0.0")
    row = classify(_topic(spark, payload)).first()
    assert row.message == digits and math.copysign(1, row.number_float) == -1


@pytest.mark.parametrize("number", ["1e400", "0.1234567890123456789012345", "-0.0", "1E+2", "123456789012345678901234567890.5"])
def test_a_number_as_name_keeps_its_written_form(spark, number):
    # Other keys of the same name, nested or repeated, must not be taken for it.
    payload = GOOD.replace('"a"', f'7, "inner": {{"message": 8}}, "message" :\n {number}, "more": [{{"message": 9}}]')
    assert classify(_topic(spark, payload)).first().message == number


def test_huge_numbers_are_no_integers(spark):
    payload = GOOD.replace('"a"', "1e400").replace("1,", "12345678901234567890123,")
    found = {(row.field, row.json_type) for row in field_type_profile(_topic(spark, payload)).collect()}
    assert {("message", "number"), ("number_int", "integer"), ("number_float", "number")} <= found


def test_archived_text_keeps_long_numbers_on_one_line(spark):
    body = '{"n":\r\n 12345678901234567890123456789012345678901234567890}'
    request = spark.createDataFrame([(1, dt.datetime(2026, 3, 2), "POST", "application/json", body)],
                                    "request_id long, received_at timestamp, method string, content_type string, body string")
    assert archive_rows(gate(request)).first().raw == body.replace("\r\n", "  ")


def test_event_time_windows_do_not_depend_on_the_run(spark, small):
    first, second = (
        sorted(map(tuple, event_time_windows_stream_query(spark, small).collect())) for _ in range(2)
    )
    good = classify(spark.read.parquet(f"{small}/topic_messages.parquet")).where(F.col("error_code").isNull()).count()
    assert first == second and 0 < sum(r[-1] for r in first) <= good


def test_event_time_windows_count_every_message_whatever_the_order_of_files(spark, tmp_path):
    # Made-up messages of twelve days, the latest day's file written first; every third event is six days old.
    sent = [(dt.datetime(2026, 3, day, hour), day * 24 + hour) for day in range(12, 0, -1) for hour in range(0, 24, 5)]
    rows = []
    for time, n in sent:
        event = time - dt.timedelta(days=6 * (n % 3 == 0))
        rows.append((n, time, GOOD.replace("2026-03-02 10:00:00", f"{event:%Y-%m-%d %H:%M:%S}").encode()))
    for start in range(0, len(rows), 20):
        part = spark.createDataFrame(rows[start : start + 20], "message_id long, publish_time timestamp, value binary")
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic_messages.parquet")
    expected = classify(spark.read.parquet(f"{tmp_path}/topic_messages.parquet")).groupBy(F.date_trunc("hour", "timestamp")).count()
    for batch_bytes in (10 << 30, 5000):
        found = event_time_windows_stream_query(spark, str(tmp_path), batch_bytes).select("window_start", "messages")
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
