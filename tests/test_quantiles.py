"""Exact group medians by interval refinement, against plain sorting."""

from __future__ import annotations

import random
import statistics

import pytest

from eventpipe.operators.quantiles import PART, deal, group_medians


def _expected(rows):
    groups = {}
    for k, x in rows:
        groups.setdefault(k, []).append(x)
    return {k: (len(v), statistics.median(v)) for k, v in groups.items()}


@pytest.mark.parametrize("max_candidates", [5, 50, 200_000])
def test_medians_match_sorting(spark, max_candidates):
    rng = random.Random(7)
    rows = []
    # A hot group holding most rows, with many ties, beside small groups.
    rows += [("hot", float(rng.choice([0.0, 1.5, -2.0, rng.random()]))) for _ in range(3000)]
    rows += [("hot", 1e300), ("hot", -1e300), ("hot", -0.0)]
    rows += [(f"g{i}", rng.gauss(0, 1)) for i in range(40) for _ in range(rng.randint(1, 12))]
    rows += [("one", 42.0), ("pair", 1.0), ("pair", 2.0), ("same", 3.0), ("same", 3.0), ("same", 3.0)]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r.k: (r.n, r.median) for r in group_medians(df, "k", "x", max_candidates).collect()}
    assert got == _expected(rows)


def test_a_group_of_equal_values_is_dealt_over_many_parts(spark):
    rows = spark.range(10_000).selectExpr("'hot' AS k", "1.5D AS x")
    sizes = [row["count"] for row in deal(rows, "k", "x", 10).groupBy(PART).count().collect()]
    assert sum(sizes) == 10_000 and max(sizes) < 3000
