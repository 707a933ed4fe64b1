"""The payload classifier: literal edge cases, a brute-force check and plan shape."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from eventpipe.operators.records import classify, error_rows, valid_rows
from eventpipe.sources.landed import read_landed

BASE = {"message": '"m"', "number_int": "1", "number_float": "2.5", "timestamp": '"2022-12-15 10:11:12"'}


def payload(**fields) -> bytes:
    """Build a payload from the base record; a value of None drops the key."""
    merged = {**BASE, **fields}
    body = ", ".join(f'"{k}": {v}' for k, v in merged.items() if v is not None)
    return ("{" + body + "}").encode("utf-8")


def run(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "message_id long, value binary")
    rows = classify(df).orderBy("message_id").collect()
    return rows


FIELD_CASES = [
    ("message", "null", None, None),
    ("message", None, "missing_field", None),
    ("message", '"it\'s é"', None, "it's é"),
    ("message", "5", None, "5"),
    ("message", '{"a": 1}', "invalid_string", None),
    ("number_int", "-3.7", None, -3),
    ("number_int", '"3.7"', "invalid_int", None),
    ("number_int", '" +7 "', None, 7),
    ("number_int", '"1_000"', None, 1000),
    ("number_int", '"1__0"', "invalid_int", None),
    ("number_int", "true", None, 1),
    ("number_int", "null", "invalid_int", None),
    ("number_int", "9223372036854775807", None, 9223372036854775807),
    ("number_int", "9223372036854775808", "invalid_int", None),
    ("number_int", "1e30", "invalid_int", None),
    ("number_int", "1e3", None, 1000),
    ("number_float", '"1e3"', None, 1000.0),
    ("number_float", '".5"', None, 0.5),
    ("number_float", '"1_0.5"', None, 10.5),
    ("number_float", '"nan"', None, "nan"),
    ("number_float", '"-inf"', None, float("-inf")),
    ("number_float", '"INFINITY"', None, float("inf")),
    ("number_float", '"1.5f"', "invalid_float", None),
    ("number_float", '"0x1p3"', "invalid_float", None),
    ("number_float", '"1d"', "invalid_float", None),
    ("number_float", '"-nan"', "invalid_float", None),
    ("number_float", "[1]", "invalid_float", None),
    ("number_float", "NaN", "malformed_json", None),
    ("timestamp", "null", None, None),
    ("timestamp", None, "missing_field", None),
    ("timestamp", '"1671100000"', None, dt.datetime(2022, 12, 15, 10, 26, 40)),
    ("timestamp", "1671100000.5", None, dt.datetime(2022, 12, 15, 10, 26, 40, 500000)),
    ("timestamp", '"2022-12-15"', None, dt.datetime(2022, 12, 15)),
    ("timestamp", '"2022-12-15T10:11:12+02:00"', None, dt.datetime(2022, 12, 15, 8, 11, 12)),
    ("timestamp", '"2022-12-15T10:11:12Z"', None, dt.datetime(2022, 12, 15, 10, 11, 12)),
    ("timestamp", '"2022-1-5 3:04"', None, dt.datetime(2022, 1, 5, 3, 4)),
    ("timestamp", '"2022-12-15 10:11:12.345"', None, dt.datetime(2022, 12, 15, 10, 11, 12, 345000)),
    ("timestamp", '"2022-12-15T10:11:12.1234567Z"', None, dt.datetime(2022, 12, 15, 10, 11, 12, 123456)),
    ("timestamp", '"2022-12-15 23:59:59.999999-01:30"', None, dt.datetime(2022, 12, 16, 1, 29, 59, 999999)),
    ("timestamp", '"10:11:12"', "invalid_timestamp", None),
    ("timestamp", '"2022-02-30"', "invalid_timestamp", None),
    ("timestamp", '"2022-13-01"', "invalid_timestamp", None),
    ("timestamp", '"2022-12-15 10:11:60"', "invalid_timestamp", None),
    ("timestamp", '"999999999999"', "invalid_timestamp", None),
    ("timestamp", '"99999999999999999"', "invalid_timestamp", None),
    ("timestamp", '""', "invalid_timestamp", None),
    ("timestamp", "true", "invalid_timestamp", None),
    ("timestamp", "1.5e9", "invalid_timestamp", None),
]


@pytest.mark.parametrize("name,json_value,code,expected", FIELD_CASES)
def test_field_edge_cases(spark, name, json_value, code, expected):
    fields = {name: json_value}
    row = run(spark, [payload(**fields)])[0]
    assert row.error_code == code
    if code is not None:
        return
    got = {"message": row.message, "number_int": row.number_int, "number_float": row.number_float, "timestamp": row.timestamp}[name]
    if expected == "nan":
        assert math.isnan(got)
    elif isinstance(expected, dt.datetime):
        assert got == expected
    else:
        assert got == expected


WHOLE_CASES = [
    (b"\xff", "invalid_utf8"),
    (b"\xed\xa0\x80", "invalid_utf8"),
    (b"\xc0\x80", "invalid_utf8"),
    (b"", "malformed_json"),
    (b"   ", "malformed_json"),
    (b"{'message': 'm'}", "malformed_json"),
    (payload()[:-1] + b",}", "malformed_json"),
    (payload() + b" x", "malformed_json"),
    (payload() + b"]", "malformed_json"),
    (payload()[:-5], "malformed_json"),
    (b'{"message", "pump-3", "number_int": 4, "number_float": 0.5, "timestamp": null}', "malformed_json"),
    (b"null", "not_an_object"),
    (b"5", "not_an_object"),
    (b"[" + payload() + b"]", "not_an_object"),
    (b"{}", "missing_field"),
    (payload(message=None, Message='"m"'), "missing_field"),
    (payload(extra='{"nested": [1, 2]}'), None),
    (b"\n  " + payload() + b"\r\n", None),
    (b'{"message": "m", "number_int": 1, "number_int": 7, "number_float": 2.5, "timestamp": null}', None),
    (b'{"message": "m", "number_int": "seven", "number_float": 1.0}', "invalid_int"),
]


@pytest.mark.parametrize("value,code", WHOLE_CASES)
def test_whole_payload_cases(spark, value, code):
    assert run(spark, [value])[0].error_code == code


def test_null_payload_is_malformed(spark):
    df = spark.createDataFrame([(1, None)], "message_id long, value binary")
    assert classify(df).first().error_code == "malformed_json"


def test_repeated_key_keeps_last(spark):
    row = run(spark, [b'{"message": "m", "number_int": 1, "number_int": 7, "number_float": 2.5, "timestamp": null}'])[0]
    assert row.number_int == 7


def test_error_texts(spark):
    rows = run(
        spark,
        [
            payload(timestamp=None),
            payload(number_int='"n/a"'),
            payload(number_float='"1,5"'),
            payload(number_int="null"),
            b"[]",
        ],
    )
    assert [r.err_message for r in rows] == [
        "'timestamp'",
        "invalid literal for int() with base 10: 'n/a'",
        "could not convert string to float: '1,5'",
        "invalid_int",
        "not_an_object",
    ]


@pytest.mark.parametrize("folder_fixture", ["small", "odd"])
def test_matches_brute_force_on_topic_table(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    topic = read_landed(spark, folder, "topic_messages")
    rows = classify(topic).collect()
    assert len(rows) == topic.count()
    for r in rows:
        code, message, n_int, n_float, event_time = bf.classify(bytes(r.value))
        assert r.error_code == code, bytes(r.value)[:200]
        if code is None:
            assert r.number_int == n_int
            assert (math.isnan(n_float) and math.isnan(r.number_float)) or r.number_float == n_float
            assert r.timestamp == event_time
            if message is not None and message != r.message:
                assert float(message) == float(r.message)
            else:
                assert r.message == message


def test_every_row_has_one_outcome(spark, small):
    topic = read_landed(spark, small, "topic_messages")
    classified = classify(topic)
    good = valid_rows(classified).count()
    bad = error_rows(classified).count()
    assert good + bad == topic.count()


def test_plan_has_no_python_and_no_shuffle(spark, small):
    topic = read_landed(spark, small, "topic_messages")
    plan = classify(topic)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filtering_does_not_repeat_the_parse(spark, small):
    topic = read_landed(spark, small, "topic_messages")
    classified = classify(topic)
    base = classified._jdf.queryExecution().optimizedPlan().toString().count("parseJson")
    filtered = valid_rows(classified).where(F.col("number_int") > 0)
    after = filtered._jdf.queryExecution().optimizedPlan().toString().count("parseJson")
    assert after == base == 2
