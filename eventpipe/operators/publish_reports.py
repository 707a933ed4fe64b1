"""Reports that hold the sending clients' own publish log against the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpipe.operators.records import classify


def publish_reconciliation(publishes: DataFrame, topic: DataFrame) -> DataFrame:
    """Messages on which log and topic differ: ``(message_id, outcome, log_entries, deliveries)``.

    ``lost``: a client saw the publish succeed, but the topic never got it;
    ``unlogged``: delivered, but in no client's log; ``unconfirmed``: delivered,
    though no client saw it succeed.  Both tables are counted in one grouping,
    so repeated entries are combined before the shuffle.
    """
    logged = publishes.where(F.col("message_id").isNotNull()).select(
        "message_id", F.lit(1).alias("logged"), F.lit(0).alias("delivered"), F.coalesce("confirmed", F.lit(False)).alias("confirmed")
    )
    delivered = topic.select("message_id", F.lit(0), F.lit(1), F.lit(False))
    ids = logged.union(delivered).groupBy("message_id").agg(
        F.sum("logged").alias("log_entries"), F.sum("delivered").alias("deliveries"), F.max("confirmed").alias("confirmed")
    )
    outcome = (
        F.when((F.col("deliveries") == 0) & F.col("confirmed"), "lost")
        .when((F.col("deliveries") > 0) & (F.col("log_entries") == 0), "unlogged")
        .when((F.col("deliveries") > 0) & ~F.col("confirmed"), "unconfirmed")
    )
    return ids.select("message_id", outcome.alias("outcome"), "log_entries", "deliveries").where(F.col("outcome").isNotNull())


PUBLISH_RECONCILIATION_SQL = """
WITH log AS (SELECT message_id, COUNT(*) AS n, bool_or(confirmed IS TRUE) AS ok FROM publishes WHERE message_id IS NOT NULL GROUP BY 1),
     got AS (SELECT message_id, COUNT(*) AS n FROM topic_messages GROUP BY 1),
     both_sides AS (
       SELECT message_id,
              CASE WHEN got.n IS NULL AND log.ok THEN 'lost'
                   WHEN got.n IS NOT NULL AND log.n IS NULL THEN 'unlogged'
                   WHEN got.n IS NOT NULL AND NOT log.ok THEN 'unconfirmed' END AS outcome,
              coalesce(log.n, 0) AS log_entries, coalesce(got.n, 0) AS deliveries
       FROM log FULL JOIN got USING (message_id))
SELECT * FROM both_sides WHERE outcome IS NOT NULL
"""


def client_error_report(publishes: DataFrame, topic: DataFrame) -> DataFrame:
    """Per client that logged messages of the topic: how many there are, how many fail parsing, and the most frequent reason.

    A message logged by two clients counts for both, one without a known client
    for the null client.  Messages are counted per client and reason before any
    client's rows come together, so one very large client is no burden.
    """
    outcomes = classify(topic).select("message_id", "error_code").dropDuplicates(["message_id"])
    senders = publishes.where(F.col("message_id").isNotNull() & F.col("client").isNotNull()).select("message_id", "client").distinct()
    reasons = outcomes.join(senders, "message_id", "left").groupBy("client", "error_code").agg(F.count("*").alias("n"))
    is_error = F.col("error_code").isNotNull()
    errors = F.coalesce(F.sum(F.when(is_error, F.col("n"))), F.lit(0))
    first = F.min(F.when(is_error, F.struct((-F.col("n")).alias("rank"), "error_code")))
    return reasons.groupBy("client").agg(
        F.sum("n").alias("messages"),
        errors.alias("errors"),
        (errors / F.sum("n")).alias("error_share"),
        first["error_code"].alias("top_error"),
    )
