"""Deletion requests: remove everything sent under given message names from all that the flow stores."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe.functions.json import ROOT, as_text
from eventpipe.operators.message_reports import normalize_name
from eventpipe.operators.records import _DOC, kind_of, payload_fields, text_of
from eventpipe.session import work_dir
from eventpipe.sources.export import export_ndjson
from eventpipe.sources.runs import delete_rows
from eventpipe.sources.tables import read_table
from eventpipe.sources.topic import publish

log = logging.getLogger(__name__)
FLAG = "_ep_listed"


def is_listed(name: Column, names: list[str]) -> Column:
    """True for a name that equals a listed one but for case and surrounding white space."""
    return F.coalesce(normalize_name(name).isin(*(normalize_name(F.lit(listed)) for listed in names)), F.lit(False))


def flag_payloads(df: DataFrame, names: list[str], value: str, is_text: bool = False) -> DataFrame:
    """Add a flag to JSON payloads whose top-level ``message`` is listed, and to arrays that hold such an object.

    Payloads that fail other rules of the parser are flagged all the same.
    """
    items = F.try_variant_get(F.col(_DOC), ROOT, "array<variant>")
    in_items = F.exists(items, lambda item: is_listed(as_text(F.try_variant_get(item, "$.message", "variant")), names))
    itself = kind_of("message").isin("string", "number", "boolean") & is_listed(text_of("message"), names)
    return payload_fields(df, value, is_text).select(*df.columns, (itself | F.coalesce(in_items, F.lit(False))).alias(FLAG))


def erase_from_topic(spark: SparkSession, names: list[str], folder: str) -> None:
    """Replace a topic folder by its remaining payloads, if any payload has to go.

    The remaining payloads are first written to a folder of their own, which is
    logged: if this is stopped while it replaces the topic, they are all there.
    Stop streams on the topic before, and give them new checkpoints afterwards.
    """
    topic = spark.read.parquet(folder)
    flagged = flag_payloads(topic, names, "value")
    if flagged.where(FLAG).isEmpty():
        return
    remaining = work_dir(spark, "topic-after-erasure")
    flagged.where(~F.col(FLAG)).drop(FLAG).write.parquet(remaining)
    log.info("remaining payloads of %s are in %s", folder, remaining)
    keep = tuple(column for column in topic.columns if column != "value")
    publish(spark.read.schema(topic.schema).parquet(remaining), folder, keep=keep, mode="overwrite")


def erase_names(
    spark: SparkSession, names: list[str], tables: dict[str, str], topic_folder: str, export_folder: str
) -> None:
    """Erase ``names`` from ``raw``, the topic, ``messages`` and every run of ``enriched``, then export anew.

    Only table partitions that hold a listed name are written again.  Stopped
    anywhere, it can be repeated; repeating it after its end changes nothing.
    Folders that merging files has left behind are no part of a table any more:
    delete those that ``compact`` returned before.
    """
    delete_rows(spark, tables["raw"], lambda rows: flag_payloads(rows, names, "raw", is_text=True), FLAG)
    erase_from_topic(spark, names, topic_folder)
    for table in ("messages", "enriched"):
        delete_rows(spark, tables[table], lambda rows: rows.withColumn(FLAG, is_listed(F.col("message"), names)), FLAG)
    export_ndjson(read_table(spark, tables["enriched"]), export_folder)
