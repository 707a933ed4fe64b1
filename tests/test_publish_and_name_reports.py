"""Reports on clients, event families and value histories, against plain Python and SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from compare import duckdb_rows, same_rows
from eventpipe.operators import name_reports, publish_reports
from eventpipe.operators.name_reports import event_family_rollup, message_value_history
from eventpipe.operators.publish_reports import client_error_report, publish_reconciliation
from eventpipe.operators.records import classify
from eventpipe.plans import message_queries, topic_queries
from eventpipe.schemas import MESSAGES, PUBLISHES, TOPIC_MESSAGES

T0 = dt.datetime(2026, 3, 2, 23, 59, 58)


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (topic_queries.publish_reconciliation_query, publish_reports.PUBLISH_RECONCILIATION_SQL),
        (message_queries.event_family_rollup_query, name_reports.EVENT_FAMILY_ROLLUP_SQL),
        (message_queries.message_value_history_query, name_reports.MESSAGE_VALUE_HISTORY_SQL),
    ],
)
def test_reports_equal_their_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    same, why = same_rows(map(tuple, query(spark, path).collect()), duckdb_rows(path, sql))
    assert same, why


def publishes(spark, rows):
    rows = [(i, message_id, client, T0, confirmed) for i, (message_id, client, confirmed) in enumerate(rows)]
    return spark.createDataFrame(rows, PUBLISHES)


def topic(spark, rows):
    return spark.createDataFrame([(i, T0, bytearray(value)) for i, value in rows], TOPIC_MESSAGES)


def test_repeated_entries_and_deliveries_change_no_outcome(spark):
    log = [(1, "a", True), (1, "b", None), (2, "a", False), (3, None, True), (4, "a", None), (None, "a", True), (5, "a", False)]
    sent = [(1, b""), (4, b""), (4, b""), (5, b""), (6, b"")]
    for times in (1, 2):
        found = publish_reconciliation(publishes(spark, log * times), topic(spark, sent * times)).collect()
        assert sorted(map(tuple, found)) == [
            (3, "lost", times, 0),
            (4, "unconfirmed", times, 2 * times),
            (5, "unconfirmed", times, times),
            (6, "unlogged", 0, times),
        ]


def test_ties_null_clients_and_shared_messages(spark):
    # 0 is not JSON, 1 and 3 are no objects, 2 is not UTF-8.
    sent = [(0, b"{"), (1, b"[]"), (2, b"\xff"), (2, b"\xff"), (3, b"1")]
    log = [(0, "a", True), (0, "a", True), (1, "a", True), (1, "A ", None), (2, None, True), (3, "", False), (3, "b", True), (9, "x", True)]
    found = client_error_report(publishes(spark, log), topic(spark, sent)).collect()
    assert {row.client: tuple(row)[1:] for row in found} == {
        "a": (2, 2, 1.0, "malformed_json"),
        "A ": (1, 1, 1.0, "not_an_object"),
        "": (1, 1, 1.0, "not_an_object"),
        "b": (1, 1, 1.0, "not_an_object"),
        None: (1, 1, 1.0, "invalid_utf8"),
    }


def test_client_errors_equal_a_plain_count(spark, odd):
    codes = {row.message_id: row.error_code for row in classify(spark.read.parquet(f"{odd}/topic_messages.parquet")).collect()}
    clients = defaultdict(set)
    for row in spark.read.parquet(f"{odd}/publishes.parquet").collect():
        if row.client is not None:
            clients[row.message_id].add(row.client)
    expected = defaultdict(Counter)
    for message_id, code in codes.items():
        for client in clients.get(message_id) or {None}:
            expected[client][code] += 1
    found = topic_queries.client_error_report_query(spark, odd).collect()
    assert len(found) == len(expected)
    for row in found:
        counts = expected[row.client]
        errors = {code: n for code, n in counts.items() if code}
        top = min(errors, key=lambda code: (-errors[code], code)) if errors else None
        assert tuple(row)[1:] == (counts.total(), sum(errors.values()), sum(errors.values()) / counts.total(), top)


def messages(spark, rows):
    return spark.createDataFrame([(name, value, 0.0, None if s is None else T0 + dt.timedelta(seconds=s)) for name, value, s in rows], MESSAGES)


def test_families_have_the_same_total_on_every_level(spark):
    rows = [("a-1-2", 0, 0), (" A-1-2\t", 0, 5), ("a-1-3", 0, 0), ("a-1", 0, 0), ("-7", 0, 0), ("x\n", 0, 0), ("x-1\n1", 0, 0), (None, 0, 0), ("a", 0, None)]
    found = {tuple(row)[:3]: tuple(row)[3:] for row in event_family_rollup(messages(spark, rows)).collect()}
    day = T0.date()
    assert found["family_day", "a-1", day] == (2, 2) and found["family_day", "a-1", day + dt.timedelta(1)] == (1, 1)
    assert found["family", "a-1", None] == (3, 2) and found["total", None, None] == (7, 6)
    assert found["family", "a", None] == found["family", "", None] == found["family", "x-1\n1", None] == (1, 1)
    for level in ("family_day", "family", "day", "total"):
        assert sum(rows for key, (rows, _) in found.items() if key[0] == level) == 7
    assert event_family_rollup(messages(spark, rows).limit(0)).collect() == []


def test_a_value_that_returns_starts_a_new_period(spark):
    hour = 3600
    rows = [("a", 1, 0), ("a", 1, 1), ("a", 0, 1), ("a", 2, hour), ("a", 2, 3 * hour), ("a", 1, 3 * hour + 1), ("A", 1, 7), ("a", None, 9), ("a", 5, None)]
    for given in (rows, rows[::-1] * 2):
        found = sorted((row.message, (row.valid_from - T0).seconds, row.valid_to and (row.valid_to - T0).seconds, row.number_int, row.readings) for row in message_value_history(messages(spark, given)).collect())
        assert found == [("A", 7, None, 1, 1), ("a", 0, hour, 1, 2), ("a", hour, 3 * hour + 1, 2, 2), ("a", 3 * hour + 1, None, 1, 1)]
