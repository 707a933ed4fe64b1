"""Robust outliers of ``number_float`` per message name: median and MAD."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpipe.operators.message_reports import finite
from eventpipe.operators.quantiles import PART, deal, dealt_medians, parts_for, with_group_values


def number_float_outliers(
    messages: DataFrame, min_rows: int = 20, threshold: float = 10.0, max_candidates: int = 200_000
) -> DataFrame:
    """Rows whose ``number_float`` lies more than ``threshold`` MADs from their name's median.

    Only names with at least ``min_rows`` finite values take part, and only
    when their MAD is positive.  Medians are exact (mean of the two middle
    values for even counts).  A hot name is dealt over many tasks, each with about
    ``max_candidates`` rows at most (see ``quantiles``).
    """
    x = F.col("number_float")
    rows = messages.where(F.col("message").isNotNull() & finite(x)).select("message", "timestamp", "number_float")
    parts = parts_for(rows, max_candidates)
    rows = deal(rows, "message", "number_float", parts)
    centre = dealt_medians(rows, "message", "number_float").where(F.col("n") >= min_rows).drop("n")
    dev = with_group_values(rows, centre, "message").withColumn("dev", F.abs(x - F.col("median"))).drop(PART)
    dev = deal(dev, "message", "dev", parts)
    spread = dealt_medians(dev, "message", "dev").select("message", F.col("median").alias("mad"))
    return (
        with_group_values(dev, spread.where("mad > 0"), "message")
        .where(F.col("dev") > F.lit(threshold) * F.col("mad"))
        .select("message", "timestamp", "number_float", "median", "mad")
    )


NUMBER_FLOAT_OUTLIERS_SQL = """
WITH r AS (SELECT message, "timestamp", number_float FROM messages
           WHERE message IS NOT NULL AND isfinite(number_float)),
     c AS (SELECT message, median(number_float) AS median FROM r GROUP BY message HAVING COUNT(*) >= 20),
     d AS (SELECT r.*, c.median, abs(r.number_float - c.median) AS dev FROM r JOIN c USING (message)),
     m AS (SELECT message, median(dev) AS mad FROM d GROUP BY message)
SELECT d.message, d."timestamp", d.number_float, d.median, m.mad FROM d JOIN m USING (message)
WHERE m.mad > 0 AND d.dev > 10 * m.mad
"""
