"""Named queries across stage tables, and the whole batch flow."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from eventpipe.operators import stage_reports as sr
from eventpipe.plans.erasure import erase_names
from eventpipe.plans.jobs import run_enrich, run_ingest, run_parse
from eventpipe.plans.workspace import load, open_workspace
from eventpipe.sources.export import read_ndjson
from eventpipe.sources.topic import read_topic


def classify_dead_letters_query(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy dead-letter texts mapped to error codes."""
    return sr.classify_dead_letters(load(spark, folder, "errors"))


def dead_letter_daily_query(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each dead-letter text per day."""
    return sr.dead_letter_daily(load(spark, folder, "errors"))


def error_text_drift_query(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-letter texts on the day they first appear, with their code and count."""
    return sr.error_text_drift(load(spark, folder, "errors"))


def daily_table_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """One row per day counting traffic in every stage table."""
    return sr.daily_table_counts(
        load(spark, folder, "requests"),
        load(spark, folder, "raw_archive"),
        load(spark, folder, "topic_messages"),
        load(spark, folder, "messages"),
        load(spark, folder, "errors"),
    )


def request_to_export_query(spark: SparkSession, folder: str) -> DataFrame:
    """The whole flow in batch: ingest, parse, enrich; return the NDJSON export read back."""
    ws = open_workspace(spark, "flow")
    topic = ws.folder("topic")
    run_ingest(load(spark, folder, "requests"), ws.tables["raw"], topic)
    run_parse(read_topic(spark, topic), ws.tables["messages"], ws.tables["errors"], uuid.uuid4().hex)
    return run_enrich(spark, ws.tables["messages"], ws.tables["enriched"], ws.folder("export"), uuid.uuid4().hex)


def erase_names_everywhere(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Run the whole flow with two enrich runs, erase ``names`` from all that it stored, and return the new export."""
    ws = open_workspace(spark, "erasure")
    topic, export = ws.folder("topic"), ws.folder("export")
    run_ingest(load(spark, folder, "requests"), ws.tables["raw"], topic)
    run_parse(read_topic(spark, topic), ws.tables["messages"], ws.tables["errors"], uuid.uuid4().hex)
    for _ in range(2):
        run_enrich(spark, ws.tables["messages"], ws.tables["enriched"], export, uuid.uuid4().hex)
    erase_names(spark, names, ws.tables, topic, export)
    return read_ndjson(spark, export)


def erase_names_everywhere_query(spark: SparkSession, folder: str) -> DataFrame:
    """Erase every trace of the ``heartbeat`` messages; return the export that remains."""
    return erase_names_everywhere(spark, folder, ["heartbeat"])
