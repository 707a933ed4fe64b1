"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpipe.llm.scratch import kept


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (``a``, ``b``) to its component's smallest node.

    Returns (``node``, ``component``) for every node that has an edge to
    another node; self-loops, repeated edges and nulls are ignored.  Large-star
    and small-star steps alternate until nothing changes, which takes a
    logarithmic number of rounds.  Each step only takes minima per node, which
    combine before the shuffle, so a node with very many edges is no hot spot.
    """
    stars = kept(
        edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
        "components",
    )
    state = _state(stars)
    while state[0]:
        both = stars.union(stars.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = (
            both.where("other > node").join(least, "node").select(F.col("other").alias("hi"), F.col("least").alias("lo"))
        ).distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = large.join(lowest, "hi").select(
            F.when(F.col("lo") == F.col("least"), F.col("hi")).otherwise(F.col("lo")).alias("hi"),
            F.col("least").alias("lo"),
        )
        stars = kept(small.distinct(), "components")
        before, state = state, _state(stars)
        if state == before:
            break
    roots = stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return stars.toDF("node", "component").union(roots)


def _state(stars: DataFrame) -> tuple:
    """The number of edges and a checksum of them."""
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())
