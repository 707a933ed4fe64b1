"""Exact per-group medians that never hold a whole group in one task.

Spark's exact ``median`` keeps every distinct value of a group in one
aggregation buffer, so a group holding a third of all rows lands in one task.
Here rows are dealt by ranges of (group, value) into parts of bounded size, and a
large group spans several parts:

1. The rows of each group in each part are counted.  Running totals of these
   counts, one row per group and part, tell which part holds the middle ranks.
2. Only those parts are ordered by value to pick the median.

What is found for a group goes back to its rows by group and part, so a large
group is no hot key there either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventpipe.session import ensure_checkpoint_dir

PART = "_part"


def parts_for(df: DataFrame, most_rows: int) -> int:
    """How many parts give each about ``most_rows`` rows at most, and every core one."""
    return max(-(-df.count() // most_rows), df.sparkSession.sparkContext.defaultParallelism)


def deal(df: DataFrame, key: str, value: str, parts: int) -> DataFrame:
    """Deal rows into ``parts`` by ranges of (key, value) and add the part's number.

    Equal values may lie in several parts.  The result is checkpointed, because
    another run could draw other ranges.
    """
    ensure_checkpoint_dir(df.sparkSession)
    dealt = df.withColumn("_tie", F.rand(0)).repartitionByRange(parts, key, value, "_tie").drop("_tie")
    return dealt.withColumn(PART, F.spark_partition_id()).checkpoint()


def dealt_medians(dealt: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, n, median)`` per group of rows from :func:`deal`."""
    group = Window.partitionBy(key)
    earlier = group.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(key, PART).agg(F.count(F.lit(1)).alias("m")).select(
        key, PART, "m", F.sum("m").over(group).alias("n"), F.coalesce(F.sum("m").over(earlier), F.lit(0)).alias("below")
    )
    # The middle ranks, from 0, are (n - 1) div 2 and n div 2.
    middle = sizes.where("below <= n div 2 AND below + m > (n - 1) div 2").drop("m")
    values = dealt.select(key, PART, F.col(value).alias("x")).join(middle, [key, PART])
    values = values.groupBy(key, PART, "n", "below", "x").agg(F.count(F.lit(1)).alias("c"))
    running = Window.partitionBy(key, PART).orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = values.withColumn("upto", F.col("below") + F.sum("c").over(running))
    at_lo, at_hi = F.expr("min(x) FILTER (WHERE upto > (n - 1) div 2)"), F.expr("min(x) FILTER (WHERE upto > n div 2)")
    return ranked.groupBy(key).agg(F.first("n").alias("n"), ((at_lo + at_hi) / 2).alias("median"))


def with_group_values(dealt: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """Rows from :func:`deal` with the columns of ``found``, which has one row per group; other groups are left out."""
    return dealt.join(dealt.select(key, PART).distinct().join(found, key), [key, PART])


def group_medians(df: DataFrame, key: str, value: str, max_candidates: int = 200_000) -> DataFrame:
    """``(key, n, median)`` per group of ``df``; ``value`` must be non-null and finite.

    The median is the mean of the two middle values for an even count.  One task
    orders about ``max_candidates`` rows at most.
    """
    rows = df.select(key, F.col(value).cast("double").alias(value))
    return dealt_medians(deal(rows, key, value, parts_for(rows, max_candidates)), key, value)
