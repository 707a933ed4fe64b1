"""The request gate, archive rows and request reports."""

from __future__ import annotations

import json

import brute_force as bf
from eventpipe.operators import request_reports as rr
from eventpipe.operators.requests import request_status
from eventpipe.sources.landed import read_landed


def _requests(spark, rows):
    return spark.createDataFrame(
        rows, "request_id long, received_at timestamp, method string, content_type string, body string"
    )


def test_gate_cases(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 2, 10, 0, 0, 123456)
    rows = [
        (1, t, "POST", "application/json", '{"a": 1}'),
        (2, t, "post", "application/json", '{"a": 1}'),
        (3, t, "GET", None, None),
        (4, t, "POST", None, None),
        (5, t, "POST", "text/plain", ""),
        (6, t, "POST", "application/json", "   "),
        (7, t, "POST", "application/json", '{"a": 1} trailing'),
        (8, t, "POST", "application/json", "{'a': 1}"),
        (9, t, "POST", "application/json", "[1, 2,]"),
        (10, t, "POST", "application/json", "NaN"),
        (11, t, "POST", "application/json", "null"),
        (12, t, "POST", "application/json", "[1, 2]"),
        (13, t, "POST", "application/json", ' "text" '),
    ]
    got = {r.request_id: (r.status, r.error) for r in request_status(_requests(spark, rows)).collect()}
    for request_id, _, method, _, body in rows:
        assert got[request_id] == bf.request_status(method, body), request_id


def test_gate_matches_brute_force(spark, odd):
    requests = read_landed(spark, odd, "requests")
    bodies = {r.request_id: (r.method, r.body) for r in requests.collect()}
    for r in request_status(requests).collect():
        assert (r.status, r.error) == bf.request_status(*bodies[r.request_id])


def test_archive_rows_keep_the_json_value(spark, odd):
    requests = read_landed(spark, odd, "requests")
    source = {r.request_id: r for r in requests.collect()}
    archived = rr.raw_archive_rows(requests).collect()
    accepted = [i for i, r in source.items() if bf.request_status(r.method, r.body)[0] == 204]
    assert sorted(r.request_id for r in archived) == sorted(accepted)
    for r in archived:
        assert "\n" not in r.raw
        assert json.loads(r.raw) == json.loads(source[r.request_id].body)
        assert r.timestamp == source[r.request_id].received_at.replace(microsecond=0)


def test_throughput_law(spark, small):
    out = rr.request_throughput_minute(read_landed(spark, small, "requests")).collect()
    assert all(r.received == r.accepted + r.rejected for r in out)
    assert sum(r.received for r in out) == read_landed(spark, small, "requests").count()


def _retries_brute_force(rows, window=60.0):
    accepted = sorted(
        (r for r in rows if bf.request_status(r.method, r.body)[0] == 204), key=lambda r: (r.received_at, r.request_id)
    )
    last = {}
    out = {}
    for r in accepted:
        prev = last.get(r.body)
        if prev is not None:
            gap = (r.received_at - prev.received_at).total_seconds()
            if gap <= window:
                out[r.request_id] = (prev.request_id, gap)
        last[r.body] = r
    return out


def test_retried_requests_match_brute_force(spark, odd):
    requests = read_landed(spark, odd, "requests")
    expected = _retries_brute_force(requests.collect())
    got = {r.request_id: (r.previous_request_id, r.gap_seconds) for r in rr.retried_requests(requests).collect()}
    assert got.keys() == expected.keys()
    for k, (prev, gap) in expected.items():
        assert got[k][0] == prev and abs(got[k][1] - gap) < 1e-6


def test_retried_requests_window_edges(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2, 10, 0, 59)
    body = '{"message": "m"}'
    rows = [
        (1, t0, "POST", None, body),
        (2, t0 + dt.timedelta(seconds=60), "POST", None, body),  # exactly 60 s: a retry
        (3, t0 + dt.timedelta(seconds=120, microseconds=1), "POST", None, body),  # just over 60 s
        (4, t0 + dt.timedelta(seconds=120, microseconds=1), "POST", None, body),  # same instant as 3
        (5, t0 + dt.timedelta(seconds=130), "GET", None, body),  # rejected, never matches
    ]
    got = {r.request_id: r.previous_request_id for r in rr.retried_requests(_requests(spark, rows)).collect()}
    assert got == {2: 1, 4: 3}


def test_retried_requests_are_never_sent_to_every_task(spark):
    plan = rr.retried_requests(_requests(spark, []))._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Broadcast" not in plan
