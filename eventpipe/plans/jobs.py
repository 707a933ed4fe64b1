"""The flow's three batch jobs: ingest, parse and enrich.

* ingest: gate landed requests, archive accepted bodies to ``raw``, then
  publish them to a topic folder;
* parse: classify topic payloads, append good rows to ``messages`` and dead
  letters to ``errors``, and record the run's counts;
* enrich: append every ``messages`` row with ``sum`` to ``enriched`` under a
  run id, then export the whole ``enriched`` table as NDJSON.

Each job persists the one DataFrame both of its writes read, so the input is
parsed once; the cache is recomputed from the source if an executor is lost.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe.operators.enrich import with_sum
from eventpipe.operators.records import RECORD_COLUMNS, classify, error_rows, outcome_counts, valid_rows
from eventpipe.operators.requests import archive_rows, gate, request_status
from eventpipe.sources.export import export_ndjson, read_ndjson
from eventpipe.sources.runs import log_runs, replace_runs
from eventpipe.sources.tables import RUN_ID, append, read_table, rows_of_write, stored_rows
from eventpipe.sources.topic import publish

log = logging.getLogger(__name__)


def run_ingest(requests: DataFrame, raw_table: str, topic_folder: str, write_id: str | None = None) -> DataFrame:
    """Gate requests, archive accepted ones to ``raw``, then publish them.

    Returns ``(request_id, status, error)`` per request.  Archive comes first:
    if it fails, nothing is published.  The published payload is the UTF-8
    encoding of the archived ``raw`` text.  Each call appends again.
    """
    write_id = write_id or uuid.uuid4().hex
    archived = archive_rows(gate(requests)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append(archived, raw_table, write_id)
        publish(archived, topic_folder, value="raw")
    finally:
        archived.unpersist()
    return request_status(requests)


def run_parse(
    topic: DataFrame,
    messages_table: str,
    errors_table: str,
    run_id: str,
    now: Column | dt.datetime | None = None,
    metrics_table: str | None = None,
    fields: dict[str, Column] | None = None,
) -> DataFrame:
    """Parse a topic backlog once: good rows to ``messages``, the rest to ``errors``.

    Rerunning with the same ``run_id`` replaces that run's rows; a new id
    appends again.  ``fields`` are stored beside the four typed columns, which the
    table must have room for (see ``add_columns``).  Returns the rows the run added
    to ``messages``.
    """
    spark = topic.sparkSession
    # The payload is not written again, so it stays out of the cache.
    classified = classify(topic, fields=fields).drop("value").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        append(valid_rows(classified, keep=tuple(fields or ())), messages_table, run_id)
        append(error_rows(classified, now), errors_table, run_id)
        record_counts(classified, run_id, metrics_table)
    finally:
        classified.unpersist()
    return rows_of_write(spark, messages_table, run_id)


def parse_by_hour(topic: DataFrame) -> DataFrame:
    """Each delivery's ``publish_time``, UTC ``hour`` and parse outcome, for :func:`run_parse_by_hour`.

    ``value`` stays where the payload is malformed JSON, so that it can be mended and parsed again.
    """
    hour = F.date_format("publish_time", "yyyy-MM-dd'T'HH")
    value = F.when(F.col("error_code") == "malformed_json", F.col("value"))
    return classify(topic.withColumn("hour", hour)).select("publish_time", "hour", value.alias("value"), *RECORD_COLUMNS)


def run_parse_by_hour(topic: DataFrame, messages_table: str, errors_table: str, now: Column | dt.datetime | None = None) -> None:
    """Parse deliveries as one run per UTC hour of ``publish_time``, all hours in one job.

    Hours parsed before are replaced in both tables, also where one of them gets
    no rows any more.  Runs of other hours stay untouched.  The result of
    :func:`parse_by_hour` is stored without parsing it again; persist it, as it is
    read three times.
    """
    is_parsed = "error_code" in topic.columns
    classified = topic if is_parsed else parse_by_hour(topic).drop("value").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        is_good = F.col("error_code").isNull()
        counts = classified.groupBy("hour").agg(F.count_if(is_good).alias("good"), F.count_if(~is_good).alias("bad")).collect()
        hours = [row["hour"] for row in counts]
        good, bad = ({row["hour"]: row[kind] for row in counts if row[kind]} for kind in ("good", "bad"))
        replace_runs(valid_rows(classified, keep=("hour",)), messages_table, "hour", hours, good)
        log_runs(topic.sparkSession, messages_table, hours)
        replace_runs(error_rows(classified, now, keep=("hour",)), errors_table, "hour", hours, bad)
    finally:
        if not is_parsed:
            classified.unpersist()


def rows_by_hour(spark: SparkSession, table: str) -> DataFrame:
    """``(hour, rows)`` of a table that :func:`run_parse_by_hour` wrote."""
    hour = F.to_timestamp(RUN_ID, "yyyy-MM-dd'T'HH")
    return stored_rows(spark, table).groupBy(hour.alias("hour")).agg(F.count("*").alias("rows"))


def record_counts(classified: DataFrame, write_id: str, metrics_table: str | None) -> None:
    """Log the records read, good and dead-lettered, and append them to ``metrics_table``."""
    row = classified.agg(*outcome_counts()).first()
    log.info("parse %s: records=%s good=%s errors=%s", write_id, row["records"], row["good"], row["errors"])
    if metrics_table:
        spark = classified.sparkSession
        counts = spark.createDataFrame([(row["records"], row["good"], row["errors"])], "records long, good long, errors long")
        append(counts, metrics_table, write_id)


def run_enrich(
    spark: SparkSession, source_table: str, enriched_table: str, export_folder: str, run_id: str
) -> DataFrame:
    """One run of the hourly enrich.

    Appends every row of ``source_table`` with ``sum`` to ``enriched_table``
    under ``run_id`` (not incremental: the whole table each run), then, only
    after the append succeeded, exports the entire enriched table to
    ``export_folder`` as NDJSON, replacing the previous export.  Returns the
    export read back.
    """
    append(with_sum(read_table(spark, source_table)), enriched_table, run_id)
    export_ndjson(read_table(spark, enriched_table), export_folder)
    return read_ndjson(spark, export_folder)


def export_run_ndjson(spark: SparkSession, enriched_table: str, run_id: str, folder: str) -> DataFrame:
    """Export only one run's enriched rows, as NDJSON under ``folder/run_id=<run_id>``.

    For consumers that cannot reread the whole table every hour.  The run's
    rows are read by partition pruning on the hidden write id; with dynamic
    partition overwrite only that run's subfolder is replaced, so a retried
    run rewrites its own export and every other run's export stays.
    Returns that run's export read back.
    """
    rows = rows_of_write(spark, enriched_table, run_id).withColumn("run_id", F.lit(run_id))
    export_ndjson(rows, folder, partition_by=("run_id",), keep_other_partitions=True)
    return read_ndjson(spark, f"{folder.rstrip('/')}/run_id={run_id}")
