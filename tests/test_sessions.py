"""Sessions and gaps with small buckets, so both the in-bucket and carried paths run."""

from __future__ import annotations

import datetime as dt
import random

from eventpipe.operators.message_reports import session_activity, silent_message_gaps
from eventpipe.schemas import MESSAGES


def _sessions(times, gap):
    out = []
    for t in sorted(times):
        if out and (t - out[-1][1]).total_seconds() <= gap:
            out[-1][1] = t
            out[-1][2] += 1
        else:
            out.append([t, t, 1])
    return [tuple(s) for s in out]


def test_sessions_and_gaps_match_brute_force(spark):
    rng = random.Random(3)
    t0 = dt.datetime(2026, 3, 2)
    rows = []
    for name in ("hot", "a", "b"):
        t = t0
        for _ in range(300 if name == "hot" else 30):
            t += dt.timedelta(seconds=rng.choice([0, 1, 2, 3, 7, 30]), microseconds=rng.randint(0, 999999))
            rows.extend([(name, 1, 1.0, t)] * rng.choice([1, 1, 2]))
    rows.append(("a", 1, 1.0, None))
    df = spark.createDataFrame(rows, MESSAGES)
    gap, bucket = 5, 10_000_000  # 5-second silences, 10-second buckets
    got = sorted(
        (r.message, r.session_start, r.session_end, r.rows)
        for r in session_activity(df, min_gap_seconds=gap, bucket_micros=bucket).collect()
    )
    want = []
    for name in ("hot", "a", "b"):
        times = [t for n, _, _, t in rows if n == name and t is not None]
        want += [(name, s, e, n) for s, e, n in _sessions(times, gap)]
    assert got == sorted(want)
    gaps = sorted((r.message, r.gap_start, r.gap_end) for r in silent_message_gaps(df, gap, bucket).collect())
    want_gaps = []
    for name in ("hot", "a", "b"):
        s = _sessions([t for n, _, _, t in rows if n == name and t is not None], gap)
        want_gaps += [(name, s[i][1], s[i + 1][0]) for i in range(len(s) - 1)]
    assert gaps == sorted(want_gaps)


def test_rolling_mean_with_small_buckets_matches_brute_force(spark):
    from eventpipe.operators.message_reports import rolling_float_average_24h

    rng = random.Random(11)
    t0 = dt.datetime(2026, 3, 2)
    rows = []
    for name in ("hot", "cold"):
        t = t0
        for _ in range(250 if name == "hot" else 25):
            t += dt.timedelta(seconds=rng.choice([0, 0, 1, 2, 4]), microseconds=rng.choice([0, 1, 500000, 999999]))
            x = rng.choice([rng.uniform(-5, 5), float("nan"), float("inf"), None, 2.5])
            rows.extend([(name, 1, x, t)] * rng.choice([1, 1, 2]))
    df = spark.createDataFrame(rows, MESSAGES)
    window, bucket = 10_000_000, 2_000_000  # a 10-second window over 2-second buckets
    got = sorted(
        (r.message, r.timestamp, r.rows_24h, None if r.avg_24h is None else round(r.avg_24h, 9))
        for r in rolling_float_average_24h(df, window_micros=window, bucket_micros=bucket).collect()
    )
    want = []
    for name, _, _, t in rows:
        inside = [x for n, _, x, s in rows if n == name and t - dt.timedelta(microseconds=window) < s <= t]
        fin = [x for x in inside if x is not None and x == x and abs(x) != float("inf")]
        want.append((name, t, len(inside), round(sum(fin) / len(fin), 9) if fin else None))
    assert got == sorted(want)


def test_rolling_mean_writes_the_instants_of_a_minute_once(spark):
    from eventpipe.operators.message_reports import rolling_float_average_24h

    rows = spark.createDataFrame([("a", 1, 1.0, dt.datetime(2026, 3, 2))], MESSAGES)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = rolling_float_average_24h(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Rows and results for the last join, instants, instants by minute, minutes by name and back, sums to the boundary minute.
    assert plan.count("- Exchange hashpartitioning") == 7


def test_rolling_mean_keeps_odd_rows(spark):
    from eventpipe.operators.message_reports import rolling_float_average_24h

    first, nan = dt.datetime(1969, 12, 31, 23, 59, 59, 999999), float("nan")
    next_day = first + dt.timedelta(days=1)
    rows = [
        ("a", 1, 2.0, first),
        ("a", 1, 2.0, first),
        ("a", 1, None, first + dt.timedelta(microseconds=1)),
        ("a", 1, 5.0, next_day),  # exactly 24 hours later, so the first two rows have left the window
        ("", 1, nan, next_day),
        (None, 1, 1.0, first),
        ("a", 1, 1.0, None),
    ]
    got = rolling_float_average_24h(spark.createDataFrame(rows, MESSAGES)).collect()
    assert sorted((r.message, r.timestamp, r.rows_24h, r.avg_24h) for r in got) == [
        ("", next_day, 1, None),
        ("a", first, 2, 2.0),
        ("a", first, 2, 2.0),
        ("a", first + dt.timedelta(microseconds=1), 3, 2.0),
        ("a", next_day, 2, 5.0),
    ]
    assert rolling_float_average_24h(spark.createDataFrame([], MESSAGES)).collect() == []
