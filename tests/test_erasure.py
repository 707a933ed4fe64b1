"""Deletion requests over everything that the flow stores."""

from __future__ import annotations

import datetime as dt

import pytest

from eventpipe.operators.records import classify, valid_rows
from eventpipe.plans.erasure import erase_names
from eventpipe.plans.jobs import run_enrich, run_ingest, run_parse
from eventpipe.plans.stage_queries import erase_names_everywhere_query, request_to_export_query
from eventpipe.plans.workspace import open_workspace
from eventpipe.schemas import REQUESTS
from eventpipe.sources.export import read_ndjson
from eventpipe.sources.runs import compact
from eventpipe.sources.tables import read_table
from eventpipe.sources.topic import read_topic

REST = '"number_int": 1, "number_float": 2.5, "timestamp": "2026-03-02"}'
# Bodies made up for these tests: what has to go, and what looks similar.
LISTED = [
    '{"message": "Ann", ' + REST,
    '{"message": " ANN\\t", ' + REST,
    '{"message": "\\u0061nn"}',
    '{"message": "x", "message": "ann"}',
    '[1, {"message": "ann"}]',
    '{"message": 5, ' + REST,
]
OTHERS = [
    '{"message": "Anna", ' + REST,
    '{"message": null, ' + REST,
    '{"message": "ann", "message": "x"}',
    '{"inner": {"message": "ann"}}',
    '[[{"message": "ann"}]]',
    '"ann"',
    "null",
    '{"message": "Anna", ' + REST,
]


@pytest.mark.parametrize("merged", [False, True])
def test_listed_names_go_from_every_place_and_all_else_stays(spark, merged):
    ws = open_workspace(spark, "erase")
    topic, export = ws.folder("topic"), ws.folder("export")
    bodies = LISTED + OTHERS
    requests = [(i, dt.datetime(2026, 3, 2), "POST", None, body) for i, body in enumerate(bodies)]
    run_ingest(spark.createDataFrame(requests, REQUESTS), ws.tables["raw"], topic)
    run_parse(read_topic(spark, topic), ws.tables["messages"], ws.tables["errors"], "parse")
    for run in ("one", "two"):
        run_enrich(spark, ws.tables["messages"], ws.tables["enriched"], export, run)
    if merged:
        for table in ("raw", "messages", "enriched"):
            compact(spark, ws.tables[table])
    for _ in range(2):
        erase_names(spark, ["ann", "5"], ws.tables, topic, export)
        assert sorted(row.raw for row in read_table(spark, ws.tables["raw"]).collect()) == sorted(OTHERS)
        assert sorted(bytes(row.value).decode() for row in read_topic(spark, topic).collect()) == sorted(OTHERS)
        left = [None, "Anna", "Anna"]
        assert sorted((row.message for row in read_table(spark, ws.tables["messages"]).collect()), key=str) == sorted(left, key=str)
        assert sorted((row.message for row in read_ndjson(spark, export).collect()), key=str) == sorted(left * 2, key=str)
        assert read_table(spark, ws.tables["enriched"]).count() == 6
    assert valid_rows(classify(read_topic(spark, topic))).count() == 3


def test_the_export_after_an_erasure_has_all_other_rows_twice(spark, small):
    everything = request_to_export_query(spark, small).collect()
    expected = [row for row in everything if (row.message or "").strip().lower() != "heartbeat"]
    found = erase_names_everywhere_query(spark, small)
    assert 0 < len(expected) < len(everything)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected * 2))
