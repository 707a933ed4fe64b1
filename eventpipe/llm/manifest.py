"""A Merkle tree over a table, with each row's proof that it belongs to the table.

Rows are ranked within their group.  The digits of the rank are then grouped
away one after the other, lowest first, and each group nests the structs of its
children, until one row stands for a block of ``RADIX ** DIGITS`` rows.  The
blocks' digests are rolled up in the same way until one is left for each group.
Going back down, transforms and explodes turn the nested structs of a block
into the proofs of its rows without a join; only blocks meet what lies above
them by a join.  No group, however large, is ever in one task.

Digests are SHA-256 in lower-case hex.  Every two neighbours make a digest of
their concatenated digests, a last one without a neighbour makes one alone,
and a tree of one row is that row's own digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpipe.llm.scratch import kept

#: Children of a nested struct: four levels of the tree.
LEVELS = 4
RADIX = 1 << LEVELS
#: Digits of a rank that a block rolls up: 4,096 rows in a block.
DIGITS = 3

PROOF = "array<struct<sibling: string, sibling_first: boolean>>"


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value as its UTF-8 byte count, a colon and its text, or ``-`` for null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(
        F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)), 256
    )


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    nothing = F.lit("")
    return F.aggregate(
        proof,
        digest,
        lambda node, step: F.sha2(
            F.when(step["sibling_first"], F.concat(F.coalesce(step["sibling"], nothing), node)).otherwise(
                F.concat(node, F.coalesce(step["sibling"], nothing))
            ),
            256,
        ),
    )


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings in a proof, from the row's up to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: step["sibling"]), ""), 256)


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Turn ``(part, node)`` into ``(part, depth, rank, node)``: ranks from 0 in each part, and levels of its tree.

    The rows are spread by range, so the rows that come before a partition are
    counted from one row for each partition and part.
    """
    placed = rows.repartitionByRange("part", *order).sortWithinPartitions("part", *order)
    placed = kept(placed.withColumn("at", F.monotonically_increasing_id()), "ranked-rows")
    # The upper bits of these ids number the partitions, which are in order, too.
    placed = placed.withColumn("shard", F.shiftright("at", 33))
    counts = placed.groupBy("part", "shard").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    before = F.sum("rows").over(Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    size = F.sum("rows").over(Window.partitionBy("part"))
    # A tree has as many levels above its leaves as the last rank has binary digits.
    counts = counts.select(
        "part",
        "shard",
        (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
        F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0).alias("depth"),
    )
    ranked = placed.join(counts, ["part", "shard"])
    return ranked.select("part", "depth", (F.col("at") + F.col("shift")).alias("rank"), "node")


def _pair_up(levels: Column, level: Column) -> Column:
    """Append the tree level above the last one; above the root, it is repeated."""
    last = F.element_at(levels, -1)
    starts = F.sequence(F.lit(1), F.size(last), F.lit(2))
    pairs = F.transform(starts, lambda at: F.sha2(F.array_join(F.slice(last, at, 2), ""), 256))
    return F.concat(levels, F.array(F.when(level <= F.col("depth"), pairs).otherwise(last)))


def _block_up(nodes: DataFrame, below: int) -> DataFrame:
    """Nest nodes, which have ``below`` tree levels under them, into one row for each block.

    The blocks have the same columns.  The struct ``node`` of a group holds its
    ``digest``, its ``children`` and the ``levels`` of digests between them.
    """
    digits = [f"digit_{i}" for i in range(DIGITS)]
    rows = nodes.select(
        "part",
        "depth",
        F.shiftright("rank", LEVELS * DIGITS).alias("rank"),
        "node",
        *(F.shiftright("rank", LEVELS * i).bitwiseAND(RADIX - 1).alias(digit) for i, digit in enumerate(digits)),
    ).repartition("part", "rank")
    for i, digit in enumerate(digits):
        keys = ["part", "depth", "rank", *digits[i + 1 :]]
        rows = rows.groupBy(keys).agg(F.array_sort(F.collect_list(F.struct(digit, "node"))).alias("children"))
        leaves = F.transform("children", lambda child: child["node"]["digest"])
        first = below + LEVELS * i + 1
        levels = F.aggregate(F.sequence(F.lit(first), F.lit(first + LEVELS - 1)), F.array(leaves), _pair_up)
        rows = rows.withColumn("levels", levels)
        rows = rows.select(*keys, F.struct(F.element_at("levels", -1)[0].alias("digest"), "levels", "children").alias("node"))
    return rows


def _roll_up(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of nodes, blocks of these blocks and so on, until one block is left for each part."""
    passes = []
    while True:
        blocks = kept(_block_up(nodes, LEVELS * DIGITS * len(passes)), "tree-blocks")
        passes.append(blocks)
        if blocks.where("rank > 0").isEmpty():
            return passes
        nodes = blocks.select("part", "depth", "rank", F.struct("node.digest").alias("node"))


def _unfold(blocks: DataFrame, below: int) -> DataFrame:
    """Turn blocks with a ``proof`` each back into the nodes in them, with the proof of each."""
    for i in reversed(range(DIGITS)):
        rows = blocks.select("*", F.col("node.levels").alias("levels"), F.explode("node.children").alias("child"))
        rows = rows.withColumn("digit", F.col(f"child.digit_{i}").cast("int"))

        def step(level: Column) -> Column:
            at = F.call_function("shiftright", F.col("digit"), level)
            sibling = F.get(F.get(F.col("levels"), level), at.bitwiseXOR(F.lit(1)))
            return F.struct(sibling.alias("sibling"), (at.bitwiseAND(F.lit(1)) == 1).alias("sibling_first"))

        steps = F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), step)
        inside = F.greatest(F.lit(0), F.least(F.lit(LEVELS), F.col("depth") - (below + LEVELS * i)))
        blocks = rows.select(
            "part",
            "depth",
            (F.col("rank") * RADIX + F.col("digit")).alias("rank"),
            F.col("child.node").alias("node"),
            F.concat(F.slice(steps, F.lit(1), inside), "proof").alias("proof"),
            "roots",
        )
    return blocks


def _proofs(passes: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The nodes under all blocks, given ``(part, proof, roots)`` of the last pass."""
    above = tops.withColumn("rank", F.lit(0).cast("long"))
    for i, blocks in reversed(list(enumerate(passes))):
        nodes = _unfold(blocks.join(above, ["part", "rank"]), LEVELS * DIGITS * i)
        above = nodes.select("part", "rank", "proof", "roots")
    return nodes


def prove_rows(rows: DataFrame, group: str, order: str, digest: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that have a digest.

    Each value of ``group`` has a tree of its rows by ``order`` (ties by digest),
    with the root ``subroot``; a tree of all subroots by group has the root
    ``root``.  Nulls come first in both orders and are a group like any other.
    ``proof`` lists, from the row up to ``root``, the sibling on each level
    (null without one) and whether it comes first.  Equal rows each have a
    place and a proof of their own.  An empty table has no roots.  Columns
    named like the added ones are replaced.  Blocks hold all columns given, so
    give those that name a row, not its content.
    """
    node = F.struct(F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct("*").alias("row"))
    part = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = kept(rows.select(part.alias("part"), node.alias("node")), "leaves")
    groups = _roll_up(_ranked(leaves, "node.order", "node.digest"))

    subroot = F.struct("node.digest", F.col("part").alias("group"))
    top = _roll_up(_ranked(groups[-1].select(F.lit("").alias("part"), subroot.alias("node")), "node.group"))
    root = top[-1].select("part", F.array().cast(PROOF).alias("proof"), F.col("node.digest").alias("roots"))
    subroots = _proofs(top, root)
    subroots = subroots.select(
        F.col("node.group").alias("part"),
        "proof",
        F.struct(F.col("node.digest").alias("subroot"), F.col("roots").alias("root")).alias("roots"),
    )
    added = ("subroot", "root", "proof")
    return _proofs(groups, subroots).select(
        *(F.col("node.row")[column].alias(column) for column in rows.columns if column not in added), "roots.*", "proof"
    )
