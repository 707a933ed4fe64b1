"""Near-duplicate documents by an exact Jaccard join on word shingles.

The join follows the prefix-filter family: all shingles have one global order,
rarest first, and two sets can only reach the threshold if their short
prefixes in that order share a shingle.  Length, positional and suffix bounds
then discard candidates before the one exact check of each remaining pair.

Exact copies collapse to one set before the join.  In a large group of near
copies most pairs need no check either, because their sets are already known
to be connected: each set is first compared with the one nearest to the group's
middle, and only pairs that still lie in different components are enumerated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpipe.llm.scratch import kept, maybe_in, membership_filter
from eventpipe.llm.shingles import bucket_components, set_id_of, set_ids, shingle_sets

#: Shingle counts are kept in 2**18 cells; the order of shingles needs no exact counts.
CELL_BITS = 18


def _cell_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents have a shingle in each cell of the hash space."""

    def run(batches):
        counts = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch.column("text"), size):
                np.add.at(counts, shingles >> np.uint64(64 - CELL_BITS), 1)
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": pa.array(cells, pa.int64()), "n": pa.array(counts[cells])})

    rows = docs.select("text").mapInArrow(run, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << CELL_BITS, dtype=np.int64)
    counts[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _shared_buckets(docs: DataFrame, prints: DataFrame, size: int, percent: int, counts) -> DataFrame:
    """The shingles that the prefixes of two different sets have: (bucket).

    Copies of one set count once.  Only sets that several rows have need their id
    for that, so all others leave it out of the shuffle.
    """
    copied = prints.where("set_id IS NOT NULL").groupBy("set_id").count().where("count > 1")
    copied = docs.sparkSession.sparkContext.broadcast(membership_filter(copied, "set_id"))

    def run(batches):
        for batch in batches:
            buckets, owners = [], []
            for shingles in shingle_sets(batch.column("text"), size):
                if len(shingles):
                    own = set_id_of(shingles)
                    prefix = _prefix(shingles, percent, counts.value)
                    buckets.append(prefix.view(np.int64))
                    owners.append(np.full(len(prefix), own if maybe_in(copied.value, np.array([own]).view(np.uint64))[0] else 0))
            if buckets:
                yield pa.record_batch({"bucket": np.concatenate(buckets), "owner": np.concatenate(owners)})

    rows = docs.select("text").mapInArrow(run, "bucket bigint, owner bigint").withColumn("copied", F.expr("nullif(owner, 0)"))
    ends = F.count_if(F.col("copied").isNull()).alias("single"), F.min("copied").alias("low"), F.max("copied").alias("high")
    return rows.groupBy("bucket").agg(*ends).where("single + if(low IS NULL, 0, if(low = high, 1, 2)) > 1").select("bucket")


def _prefix(shingles: np.ndarray, percent: int, counts: np.ndarray) -> np.ndarray:
    """The set's shingles that come first, rarest first, as many as a similar set can't all lack."""
    order = np.lexsort((shingles, counts[shingles >> np.uint64(64 - CELL_BITS)]))
    return shingles[order[: len(shingles) - -(-percent * len(shingles) // 100) + 1]]


def _members(docs: DataFrame, size: int, percent: int, counts, wanted) -> DataFrame:
    """The prefixes' shingles that the filter ``wanted`` lets pass: (bucket, set_id, n, at, weight).

    ``weight`` is the share of the prefix that passes, in thousandths.  What
    somebody changed in a copy is in no other text, so the least changed copies
    weigh most.
    """

    def run(batches):
        for batch in batches:
            columns = [[], [], [], [], []]
            for shingles in shingle_sets(batch.column("text"), size):
                n = len(shingles)
                if not n:
                    continue
                prefix = _prefix(shingles, percent, counts.value)
                at = np.flatnonzero(maybe_in(wanted.value, prefix))
                if len(at):
                    same = (set_id_of(shingles), n, 1000 * len(at) // len(prefix))
                    own, total, weight = (np.full(len(at), value) for value in same)
                    for column, value in zip(columns, (prefix[at].view(np.int64), own, total, at, weight)):
                        column.append(value)
            if columns[0]:
                long, short = pa.int64(), pa.int32()
                arrays = [pa.array(np.concatenate(c), t) for c, t in zip(columns, (long, long, short, short, short))]
                yield pa.record_batch(arrays, names=["bucket", "set_id", "n", "at", "weight"])

    return docs.select("text").mapInArrow(run, "bucket bigint, set_id bigint, n int, at int, weight int")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Give each document the smallest id that it reaches over near-duplicate links.

    Two documents are linked when the Jaccard similarity of their sets of
    ``size``-word shingles is at least ``percent`` / 100 (A-Z lower-cased).
    Returns one row per input row: (id column, ``n_shingles``,
    ``component_id``).  Other columns are ignored, whatever their names.  A
    document without words, or with a null text, is linked with nothing and
    keeps its own id.  Rows with a null id take part in links but never name a
    component.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    prints = kept(set_ids(docs, size), "fingerprints")
    counts = spark.sparkContext.broadcast(_cell_counts(docs, size))

    shared = kept(_shared_buckets(docs, prints, size, percent, counts), "shared-prefixes")
    wanted = spark.sparkContext.broadcast(membership_filter(shared, "bucket"))
    members = _members(docs, size, percent, counts, wanted).join(shared, "bucket").distinct()
    labels = bucket_components(docs, prints, members, size, percent)

    firsts = prints.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("id").alias("first"))
    firsts = firsts.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    firsts = kept(firsts, "sets")
    roots = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    roots = kept(firsts.join(roots, "component").select("set_id", "component_id"), "components-by-set")
    return prints.join(roots, "set_id", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )
