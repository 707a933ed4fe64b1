"""Properties of the classifier over generated payloads.

Payloads are generated, not real: arbitrary bytes, and records whose fields
take random JSON values, numeric text and date text.
"""

from __future__ import annotations

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute_force as bf
from eventpipe.operators.records import classify

NUMERIC_TEXT = st.from_regex(r"\A[ +\-]?[0-9_.eE]{0,8}[a-z]?[ ]?\Z", fullmatch=True)
DATE_TEXT = st.from_regex(
    r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\.[0-9]{1,7})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\Z",
    fullmatch=True,
)
SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=12),
    NUMERIC_TEXT,
    DATE_TEXT,
    st.integers(min_value=-(10**13), max_value=10**13).map(str),
)
VALUES = st.one_of(SCALARS, st.lists(SCALARS, max_size=2), st.dictionaries(st.text(max_size=3), SCALARS, max_size=2))
FIELDS = st.dictionaries(
    st.sampled_from(["message", "number_int", "number_float", "timestamp", "Message", "extra"]), VALUES, max_size=6
)


def _encode(record: dict, style: int) -> bytes:
    text = json.dumps(record, ensure_ascii=style % 2 == 0)
    if style == 2:
        text = text[:-1]
    elif style == 3:
        text = text + " x"
    return text.encode("utf-8")


PAYLOADS = st.one_of(
    st.binary(max_size=40),
    st.tuples(FIELDS, st.integers(0, 5)).map(lambda p: _encode(*p)),
    st.tuples(FIELDS, st.integers(0, 1)).map(lambda p: _encode(*p)),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(payloads=st.lists(PAYLOADS, min_size=50, max_size=150))
def test_classify_agrees_with_brute_force(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "message_id long, value binary")
    rows = sorted(classify(df).collect(), key=lambda r: r.message_id)
    assert len(rows) == len(payloads)
    for r, payload in zip(rows, payloads):
        code, message, n_int, n_float, event_time = bf.classify(payload)
        assert r.error_code == code, payload
        if code is None:
            assert r.number_int == n_int, payload
            assert (math.isnan(n_float) and math.isnan(r.number_float)) or r.number_float == n_float, payload
            assert r.timestamp == event_time, payload
            if message is not None and r.message != message:
                assert float(r.message) == float(message), payload
            else:
                assert r.message == message, payload


BODIES = st.one_of(
    st.none(),
    st.text(max_size=30),
    st.tuples(FIELDS, st.integers(0, 5)).map(lambda p: _encode(*p).decode("utf-8")),
    st.recursive(SCALARS, lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=4), inner, max_size=3)).map(
        lambda v: json.dumps(v, ensure_ascii=False)
    ),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(bodies=st.lists(st.tuples(st.sampled_from(["POST", "POST", "post", "GET"]), BODIES), min_size=30, max_size=100))
def test_gate_and_archive_agree_with_brute_force(spark, bodies):
    import datetime as dt

    from eventpipe.operators.request_reports import raw_archive_rows
    from eventpipe.operators.requests import request_status

    t = dt.datetime(2026, 3, 2, 10, 0, 0, 999999)
    df = spark.createDataFrame(
        [(i, t, m, None, b) for i, (m, b) in enumerate(bodies)],
        "request_id long, received_at timestamp, method string, content_type string, body string",
    )
    status = {r.request_id: (r.status, r.error) for r in request_status(df).collect()}
    archived = {r.request_id: r for r in raw_archive_rows(df).collect()}
    for i, (method, body) in enumerate(bodies):
        assert status[i] == bf.request_status(method, body), body
        if status[i][0] == 204:
            # Numbers compare as doubles: an exponent form may come back as its exact double value.
            assert json.loads(archived[i].raw) == json.loads(body), body
            assert archived[i].timestamp == t.replace(microsecond=0)
        else:
            assert i not in archived
