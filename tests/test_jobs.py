"""Sinks, batch jobs and their replay behaviour."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from eventpipe.operators.enrich import with_sum
from eventpipe.plans.jobs import run_enrich, run_ingest, run_parse
from eventpipe.plans.workspace import open_workspace
from eventpipe.schemas import MESSAGES
from eventpipe.sources.export import export_ndjson, read_ndjson
from eventpipe.sources.landed import read_landed
from eventpipe.sources.tables import append, read_table
from eventpipe.sources.topic import read_topic

T0 = dt.datetime(2026, 3, 2, 10, 11, 12, 345678)


def _messages(spark, rows):
    return spark.createDataFrame(rows, MESSAGES)


def test_append_never_creates_a_table(spark):
    ws = open_workspace(spark, "missing", ())
    df = _messages(spark, [("m", 1, 1.0, T0)])
    with pytest.raises(Exception, match="does not exist"):
        append(df, f"{ws.database}.messages", "w1")
    assert not spark.catalog.tableExists(f"{ws.database}.messages")


def test_append_same_write_id_replaces_other_ids_kept(spark):
    ws = open_workspace(spark, "replace", ("messages",))
    table = ws.tables["messages"]
    append(_messages(spark, [("a", 1, 1.0, T0)]), table, "w1")
    append(_messages(spark, [("b", 2, 2.0, T0), ("b", 2, 2.0, T0)]), table, "w2")
    append(_messages(spark, [("c", 3, 3.0, T0)]), table, "w1")
    got = sorted(r.message for r in read_table(spark, table).collect())
    assert got == ["b", "b", "c"]


def test_table_files_are_compressed_with_zstd(spark):
    ws = open_workspace(spark, "codec", ("messages",))
    append(_messages(spark, [("a", 1, 1.0, T0)]), ws.tables["messages"], "w1")
    files = spark.table(ws.tables["messages"]).inputFiles()
    assert files and all(name.endswith(".zstd.parquet") for name in files)


def test_required_raw_column_null_fails(spark):
    ws = open_workspace(spark, "required", ("raw",))
    df = spark.createDataFrame([(T0, None)], "timestamp timestamp, raw string")
    with pytest.raises(Exception, match="required column raw is null"):
        append(df, ws.tables["raw"], "w1")


def test_export_round_trip_keeps_every_value(spark):
    ws = open_workspace(spark, "export", ())
    rows = [
        ("plain", 1, 0.5, T0),
        (None, None, None, None),
        ("nan", 2, float("nan"), T0),
        ("inf", -(2**63), float("inf"), dt.datetime(1901, 1, 1)),
        ("-inf", 2**63 - 1, float("-inf"), dt.datetime(2999, 12, 31, 23, 59, 59, 999999)),
        ("negzero", 0, -0.0, T0),
        ("é ünïcödé   \"quoted\" \\ back", 5, 1e308, T0),
        ("x" * 20000, 7, 1e-300, T0),
    ]
    df = with_sum(_messages(spark, rows))
    out = ws.folder("export")
    export_ndjson(df, out, single_file=True)
    back = read_ndjson(spark, out)
    assert len([p for p in back.inputFiles()]) == 1

    def key(r):
        return tuple(
            ("nan" if isinstance(v, float) and math.isnan(v) else (v, math.copysign(1, v)) if isinstance(v, float) else v)
            for v in r
        )

    assert sorted(map(key, back.collect()), key=repr) == sorted(map(key, df.collect()), key=repr)


def test_export_replaces_previous_export(spark):
    ws = open_workspace(spark, "export2", ())
    out = ws.folder("export")
    export_ndjson(with_sum(_messages(spark, [("a", 1, 1.0, T0)] * 3)), out)
    export_ndjson(with_sum(_messages(spark, [("b", 1, 1.0, T0)])), out)
    assert [r.message for r in read_ndjson(spark, out).collect()] == ["b"]


def test_enrich_runs_append_and_same_run_replaces(spark):
    ws = open_workspace(spark, "enrich", ("messages", "enriched"))
    append(_messages(spark, [("a", 1, 1.0, T0), ("b", 2, 2.0, T0), ("c", 3, 3.0, None)]), ws.tables["messages"], "m1")
    first = run_enrich(spark, ws.tables["messages"], ws.tables["enriched"], ws.folder("export"), "r1").collect()
    assert len(first) == 3
    assert {r.message: r.sum for r in first} == {"a": 2.0, "b": 4.0, "c": 6.0}
    append(_messages(spark, [("d", 4, 4.0, T0), ("e", 5, None, T0)]), ws.tables["messages"], "m2")
    second = run_enrich(spark, ws.tables["messages"], ws.tables["enriched"], ws.folder("export"), "r2")
    assert second.count() == 8
    assert read_table(spark, ws.tables["enriched"]).count() == 8
    again = run_enrich(spark, ws.tables["messages"], ws.tables["enriched"], ws.folder("export"), "r2")
    assert again.count() == 8


def test_ingest_then_parse(spark, small):
    ws = open_workspace(spark, "ingest", ("raw", "messages", "errors", "parse_metrics"))
    requests = read_landed(spark, small, "requests")
    status = run_ingest(requests, ws.tables["raw"], ws.folder("topic"))
    accepted = status.where(F.col("status") == 204).count()
    assert read_table(spark, ws.tables["raw"]).count() == accepted
    topic = read_topic(spark, ws.folder("topic"))
    assert topic.count() == accepted
    raw_bytes = sorted(r.raw.encode("utf-8") for r in read_table(spark, ws.tables["raw"]).collect())
    assert sorted(bytes(r.value) for r in topic.collect()) == raw_bytes
    added = run_parse(topic, ws.tables["messages"], ws.tables["errors"], "p1", metrics_table=ws.tables["parse_metrics"])
    errors = read_table(spark, ws.tables["errors"]).count()
    assert added.count() + errors == accepted
    metrics = read_table(spark, ws.tables["parse_metrics"]).first()
    assert (metrics.records, metrics.good, metrics.errors) == (accepted, added.count(), errors)
    run_parse(topic, ws.tables["messages"], ws.tables["errors"], "p1", metrics_table=ws.tables["parse_metrics"])
    assert read_table(spark, ws.tables["messages"]).count() == added.count()
    run_parse(topic, ws.tables["messages"], ws.tables["errors"], "p2")
    assert read_table(spark, ws.tables["messages"]).count() == 2 * added.count()


def test_same_payload_twice_gives_two_rows(spark):
    ws = open_workspace(spark, "twice", ("messages", "errors"))
    value = b'{"message": "m", "number_int": 1, "number_float": 2.0, "timestamp": "2022-12-15"}'
    topic = spark.createDataFrame([(value,), (value,)], "value binary")
    assert run_parse(topic, ws.tables["messages"], ws.tables["errors"], "p").count() == 2


def test_created_tables_have_the_declared_columns(spark):
    ws = open_workspace(spark, "schemas", ("raw", "messages", "errors", "enriched"))
    got = {
        name: [(f.name, f.dataType.simpleString()) for f in read_table(spark, table).schema.fields]
        for name, table in ws.tables.items()
    }
    assert got == {
        "raw": [("timestamp", "timestamp"), ("raw", "string")],
        "messages": [("message", "string"), ("number_int", "bigint"), ("number_float", "double"), ("timestamp", "timestamp")],
        "errors": [("err_message", "string"), ("timestamp", "timestamp")],
        "enriched": [
            ("message", "string"),
            ("number_int", "bigint"),
            ("number_float", "double"),
            ("timestamp", "timestamp"),
            ("sum", "double"),
        ],
    }
    assert "_write_id" in spark.table(ws.tables["raw"]).columns


def test_incremental_export_replaces_only_its_run(spark):
    from eventpipe.plans.jobs import export_run_ndjson

    ws = open_workspace(spark, "incremental", ("enriched",))
    out = ws.folder("export")
    append(with_sum(_messages(spark, [("a", 1, 1.0, T0)] * 2)), ws.tables["enriched"], "r1")
    first = export_run_ndjson(spark, ws.tables["enriched"], "r1", out).count()
    append(with_sum(_messages(spark, [("b", 1, 1.0, T0)])), ws.tables["enriched"], "r2")
    export_run_ndjson(spark, ws.tables["enriched"], "r2", out)
    append(with_sum(_messages(spark, [("c", 1, 1.0, T0)] * 3)), ws.tables["enriched"], "r2")
    again = export_run_ndjson(spark, ws.tables["enriched"], "r2", out).collect()
    assert first == 2
    assert sorted(r.message for r in again) == ["c", "c", "c"]
    assert read_ndjson(spark, f"{out}/run_id=r1").count() == 2
