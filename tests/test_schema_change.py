"""Messages that gain optional fields while the table is in use."""

from __future__ import annotations

import datetime as dt
import json

from eventpipe.plans.topic_queries import evolve_messages_schema, evolve_messages_schema_query, parse_messages_query
from eventpipe.schemas import TOPIC_MESSAGES

OLD, SWITCH = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)


def test_optional_fields_are_kept_by_type_from_the_switch_on(spark, tmp_path):
    # Payload ends made up for this test, with the four values that they give.
    cases = [
        ('"source": " é ", "version": 3, "meta": {"retry": -9223372036854775808, "tags": ["b", "a", ""]}', (" é ", 3, -(2**63), ["b", "a", ""])),
        ('"source": 5, "version": 3.0, "meta": {"retry": 1e2, "tags": ["b", 1]}', (None,) * 4),
        ('"source": null, "version": 9223372036854775808, "meta": {"retry": "1", "tags": ["b", null]}', (None,) * 4),
        ('"Source": "x", "version": 1, "version": 2, "meta": [{"retry": 1}]', (None, 2, None, None)),
        ('"retry": 1, "tags": ["x"], "meta": {"tags": [], "source": "x"}', (None, None, None, [])),
        ('"version": true, "meta": {"tags": "x"}', (None,) * 4),
        ('"meta": {"retry": 1}, "meta": 7', (None,) * 4),
    ]
    start = '{"message": %s, "number_int": 1, "number_float": 2, "timestamp": null, '
    rows = []
    for n, (end, _) in enumerate(cases):
        value = bytearray((start % json.dumps(str(n)) + end + "}").encode())
        rows += [(n, OLD, value), (100 + n, SWITCH, value)]
    rows.append((999, SWITCH, bytearray(b'{"source": "bad"}')))
    spark.createDataFrame(rows, TOPIC_MESSAGES).write.parquet(f"{tmp_path}/topic_messages.parquet")
    found = evolve_messages_schema(spark, str(tmp_path), SWITCH)
    assert found.columns == ["message", "number_int", "number_float", "timestamp", "source", "version", "retry", "tags"]
    expected = [(str(n), 1, 2.0, None, *values) for n, (_, new) in enumerate(cases) for values in ((None,) * 4, new)]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_the_widened_table_has_every_message(spark, small):
    columns = ["message", "number_int", "number_float", "timestamp"]
    found = evolve_messages_schema_query(spark, small)
    assert found.where("version IS NOT NULL OR source IS NOT NULL OR tags IS NOT NULL").count() > 0
    expected = parse_messages_query(spark, small).select(columns).collect()
    assert sorted(map(repr, found.select(columns).collect())) == sorted(map(repr, expected))
