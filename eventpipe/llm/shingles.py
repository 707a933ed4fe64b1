"""Distinct word shingles of texts, and exact similarity links between sets that share a bucket."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpipe.llm.components import connected_components
from eventpipe.llm.scratch import Steps, kept, maybe_in, membership_filter
from eventpipe.llm.words import mix, slices, words_of

#: Equal ranges of the hash space; a set's number of shingles in each gives the suffix bound.
PARTS = 64


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words, or null, has none.
    """
    for start, stop in slices(texts):
        words = words_of(texts.slice(start, stop - start))
        grams, bounds = words.grams(size)
        for i in range(stop - start):
            if bounds[i] < bounds[i + 1]:
                yield np.unique(grams[bounds[i] : bounds[i + 1]])
            else:
                short = words.hash[words.first[i] : words.first[i + 1]]
                value = np.array([len(short)], dtype=np.uint64)
                for h in short:
                    value = mix(value + h)
                yield value if len(short) else short


def set_id_of(shingles: np.ndarray) -> int:
    """A 64-bit id that only equal sets share."""
    return int(mix(np.add.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def set_ids(rows: DataFrame, size: int) -> DataFrame:
    """Replace the column ``text`` by ``n_shingles``, ``set_id`` and ``parts``.

    ``set_id`` is null for an empty set; ``parts`` has the number of shingles in
    each of ``PARTS`` ranges of the hash space.
    """
    others = [f for f in rows.schema if f.name != "text"]

    def run(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), size))
            numbers = pa.array([len(s) for s in sets], pa.int64())
            ids = pa.array([set_id_of(s) if len(s) else None for s in sets], pa.int64())
            parts = pa.array([np.bincount(s >> np.uint64(58), minlength=PARTS) for s in sets], pa.list_(pa.int32()))
            names = [f.name for f in others]
            columns = [*map(batch.column, names), numbers, ids, parts]
            yield pa.record_batch(columns, names=[*names, "n_shingles", "set_id", "parts"])

    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
    return rows.mapInArrow(run, f"{kinds}n_shingles bigint, set_id bigint, parts array<int>")


def _wanted_sets(rows: DataFrame, size: int, wanted) -> DataFrame:
    """(set_id, shingles) of the sets that the filter ``wanted`` lets pass."""

    def run(batches):
        for batch in batches:
            ids, sets = [], []
            for shingles in shingle_sets(batch.column("text"), size):
                if len(shingles) and maybe_in(wanted.value, np.array([set_id_of(shingles)]).view(np.uint64))[0]:
                    ids.append(set_id_of(shingles))
                    sets.append(shingles.view(np.int64))
            if ids:
                yield pa.record_batch({"set_id": pa.array(ids, pa.int64()), "shingles": pa.array(sets, pa.list_(pa.int64()))})

    found = rows.select("text").mapInArrow(run, "set_id bigint, shingles array<bigint>")
    return found.dropDuplicates(["set_id"])


def _linked(pairs: DataFrame, rows: DataFrame, parts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets whose Jaccard similarity reaches the threshold.

    The suffix bound needs only a short table; whole sets are gathered for the
    pairs that it leaves.
    """
    # Sets that share s shingles differ in a_n + b_n - 2s of them, and at least by what their parts differ.
    total = "(a_n + b_n)"
    apart = "aggregate(zip_with(a_parts, b_parts, (x, y) -> abs(x - y)), 0, (s, d) -> s + d)"
    left = pairs.join(parts.toDF("a", "a_n", "a_parts"), "a").join(parts.toDF("b", "b_n", "b_parts"), "b")
    left = left.where(f"{100 + percent} * ({total} - {apart}) >= {2 * percent} * {total}")
    with Steps() as steps:
        left = steps.kept(left.select("a", "b"), "pairs")
        wanted = membership_filter(left.select(F.explode(F.array("a", "b")).alias("set_id")), "set_id")
        sets = steps.kept(_wanted_sets(rows, size, rows.sparkSession.sparkContext.broadcast(wanted)), "sets")
        exact = left.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
        total = "(size(a_set) + size(b_set))"
        exact = exact.where(f"{100 + percent} * size(array_intersect(a_set, b_set)) >= {percent} * {total}")
        return kept(exact.select("a", "b"), "links")


def _bounds(percent: int) -> str:
    """Length and positional bounds for sets x and y that share a bucket.

    The positional bound holds for the first shingle that two sets share: all
    others that they share come after it in both.  A similar pair thus passes in
    that shingle's bucket, and it need not pass in any other.
    """
    rest = "least(x_n - x_at, y_n - y_at)"
    length = f"100 * least(x_n, y_n) >= {percent} * greatest(x_n, y_n)"
    return f"{length} AND {100 + percent} * ({rest}) >= {percent} * (x_n + y_n)"


def _labelled(members: DataFrame, links: DataFrame | None, steps: Steps) -> DataFrame:
    """Members with their set's component so far and their bucket's heaviest member, ``hub``.

    Buckets inside one component are left out.  The result lasts as long as ``steps``.
    """
    if links is None:
        rows = members.withColumn("component", F.col("set_id"))
    else:
        labels = connected_components(links).withColumnRenamed("node", "set_id")
        rows = members.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    hub = F.max(F.struct("weight", "set_id", "n", "at", "component"))
    spread = rows.groupBy("bucket").agg(hub.alias("hub"), F.min("component").alias("low"), F.max("component").alias("high"))
    spread = spread.where("low <> high").select("bucket", "hub")
    return steps.kept(rows.join(spread, "bucket"), "buckets")


def bucket_components(
    rows: DataFrame, prints: DataFrame, members: DataFrame, size: int, percent: int
) -> DataFrame:
    """Connect all sets that share a bucket and reach the Jaccard threshold: (``set_id``, ``component``).

    ``members`` has (``bucket``, ``set_id``, ``n``, ``at``, ``weight``): a set's
    number of shingles, how many of them come before the shared one in the global
    order, or 0, and how likely it is similar to many others.  ``rows`` has the texts (``text``) that the sets come from and
    ``prints`` the result of :func:`set_ids` for them.
    Sets without a link are left out.

    Each set first meets one partner: of its buckets' heaviest members, the one
    with which it shares most buckets.  Only pairs that are still in different
    components then need a check.  A large group of near copies so costs about one
    check per set, and one per pair for sets just too far from the heaviest one.
    """
    x = "set_id AS a", "n AS x_n", "at AS x_at", "component AS x_component"
    with Steps() as later:
        with Steps() as steps:
            members = _labelled(members, None, steps)
            parts = prints.where("set_id IS NOT NULL").select("set_id", "n_shingles", "parts").dropDuplicates(["set_id"])
            parts = later.kept(parts.join(members.select("set_id").distinct(), "set_id"), "parts")

            partner = members.where("component <> hub.component").selectExpr(
                *x, "hub.set_id AS b", "hub.n AS y_n", "hub.at AS y_at"
            )
            partner = partner.where(_bounds(percent)).groupBy("a", "b").count()
            partner = partner.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
            links = _linked(partner, rows, parts, size, percent)
            members = _labelled(members.drop("component", "hub"), links, later)

        strays = members.where("component <> hub.component").selectExpr("bucket", *x)
        every = members.selectExpr(
            "bucket", "set_id AS b", "n AS y_n", "at AS y_at", "component AS y_component", "component <> hub.component AS stray"
        )
        pairs = strays.join(every, "bucket").where("x_component <> y_component AND (NOT stray OR a < b)")
        pairs = pairs.where(_bounds(percent)).select("a", "b").distinct()
        links = links.union(_linked(pairs, rows, parts, size, percent))
    return connected_components(links).withColumnRenamed("node", "set_id")
