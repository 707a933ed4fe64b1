"""The volume forecast against plain Python on a few literal days."""

from __future__ import annotations

import datetime as dt

import pytest

from eventpipe.operators.forecast import hourly_volume_forecast


def test_forecast_weighs_every_day_of_the_history(spark):
    days = {dt.datetime(2026, 3, 1, 5): 4, dt.datetime(2026, 3, 15, 5): 10}
    rows = [(1000 * k + i, at) for k, (at, n) in enumerate(days.items()) for i in range(n)]
    rows.append(rows[0])
    topic = spark.createDataFrame(rows, "message_id long, publish_time timestamp")
    found = {r.hour: r for r in hourly_volume_forecast(topic).collect()}
    total = sum(0.5 ** (age / 14) for age in range(15))
    assert len(found) == 24
    row = found[dt.datetime(2026, 3, 16, 5)]
    assert row.forecast == pytest.approx((10 + 4 * 0.5) / total) and row.history_days == 15
    assert found[dt.datetime(2026, 3, 16, 6)].forecast == 0
