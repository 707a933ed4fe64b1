"""Named queries over the ``messages`` table, and the enrich and export jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe.operators import message_reports as mr
from eventpipe.operators import sketches
from eventpipe.operators.enrich import with_sum
from eventpipe.operators.latest_state import create_state_table, merge_latest, read_state
from eventpipe.operators.name_reports import event_family_rollup, message_value_history
from eventpipe.operators.outliers import number_float_outliers
from eventpipe.plans.jobs import export_run_ndjson, run_enrich
from eventpipe.plans.workspace import load, open_workspace
from eventpipe.sources.export import export_ndjson, read_ndjson
from eventpipe.sources.runs import compact, replace_runs
from eventpipe.sources.tables import append, read_table
from eventpipe.schemas import ENRICHED
from pyspark.sql.types import DateType, StringType, StructField, StructType


def enrich_sum_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every message row with ``sum = number_int + number_float``."""
    return with_sum(load(spark, folder, "messages"))


def daily_sum_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    """Daily roll-up of ``sum``: rows, rows with a finite sum, and their total."""
    return mr.daily_sum_totals(load(spark, folder, "messages"))


def hourly_message_volume_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct names per event-time hour."""
    return mr.hourly_message_volume(load(spark, folder, "messages"))


def duplicate_message_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    """Message rows stored more than once, with copy counts."""
    return mr.duplicate_message_rows(load(spark, folder, "messages"))


def latest_per_message_query(spark: SparkSession, folder: str) -> DataFrame:
    """Newest row and row count per message name."""
    return mr.latest_per_message(load(spark, folder, "messages"))


def message_stats_by_name_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per-name summary: rows, integer total, mean float, first and last event time."""
    return mr.message_stats_by_name(load(spark, folder, "messages"))


def top_messages_daily_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest names per event day."""
    return mr.top_messages_daily(load(spark, folder, "messages"))


def running_totals_per_message_query(spark: SparkSession, folder: str) -> DataFrame:
    """Running row count and integer total per name up to each row's event time."""
    return mr.running_totals_per_message(load(spark, folder, "messages"))


def latest_three_per_message_query(spark: SparkSession, folder: str) -> DataFrame:
    """The three most recent rows of each name."""
    return mr.latest_three_per_message(load(spark, folder, "messages"))


def silent_message_gaps_query(spark: SparkSession, folder: str) -> DataFrame:
    """Periods over six hours in which a name sent nothing."""
    return mr.silent_message_gaps(load(spark, folder, "messages"))


def session_activity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Activity sessions per name, split by silences over six hours."""
    return mr.session_activity(load(spark, folder, "messages"))


def name_variants_query(spark: SparkSession, folder: str) -> DataFrame:
    """Names differing only in case or surrounding white space, grouped."""
    return mr.name_variants(load(spark, folder, "messages"))


def rolling_float_average_24h_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per row, the mean finite float of its name over the preceding 24 hours."""
    return mr.rolling_float_average_24h(load(spark, folder, "messages"))


def number_float_outliers_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rows far from their name's median, measured in median absolute deviations."""
    return number_float_outliers(load(spark, folder, "messages"))


def approx_distinct_messages_daily_query(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct names per event day, in fixed memory."""
    return sketches.approx_distinct_messages_daily(load(spark, folder, "messages"))


def approx_float_percentiles_query(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated daily median, p95 and p99 of ``number_float``."""
    return sketches.approx_float_percentiles(load(spark, folder, "messages"))


def approx_heavy_names_query(spark: SparkSession, folder: str) -> DataFrame:
    """Names carrying at least one percent of rows."""
    return sketches.heavy_names(load(spark, folder, "messages"))


def _messages_table(spark: SparkSession, folder: str, label: str, extra: tuple[str, ...] = ()):
    """A workspace whose ``messages`` table holds the landed messages (one write)."""
    ws = open_workspace(spark, label, ("messages", "enriched", *extra))
    append(load(spark, folder, "messages"), ws.tables["messages"], "landed")
    return ws


def enrich_run_query(spark: SparkSession, folder: str) -> DataFrame:
    """One hourly enrich run into an empty ``enriched`` table; the export read back."""
    ws = _messages_table(spark, folder, "enrich")
    return run_enrich(spark, ws.tables["messages"], ws.tables["enriched"], ws.folder("export"), uuid.uuid4().hex)


def enrich_append_twice_query(spark: SparkSession, folder: str) -> DataFrame:
    """Two enrich runs with different run ids; the second export holds two copies of each row."""
    ws = _messages_table(spark, folder, "enrich2")
    for _ in range(2):
        exported = run_enrich(spark, ws.tables["messages"], ws.tables["enriched"], ws.folder("export"), uuid.uuid4().hex)
    return exported


def enrich_rerun_same_run_query(spark: SparkSession, folder: str) -> DataFrame:
    """An enrich run retried with the same run id replaces its rows: one copy each."""
    ws = _messages_table(spark, folder, "enrich_retry")
    run_id = uuid.uuid4().hex
    for _ in range(2):
        exported = run_enrich(spark, ws.tables["messages"], ws.tables["enriched"], ws.folder("export"), run_id)
    return exported


def export_incremental_ndjson_query(spark: SparkSession, folder: str) -> DataFrame:
    """Two hourly enrich runs, each exporting only its own rows; return both runs' exports read back.

    The second run is retried once, which rewrites only its own export.
    """
    ws = _messages_table(spark, folder, "enrich_incremental")
    out = ws.folder("export")
    for run_id in ("run-1", "run-2", "run-2"):
        append(with_sum(read_table(spark, ws.tables["messages"])), ws.tables["enriched"], run_id)
        export_run_ndjson(spark, ws.tables["enriched"], run_id, out)
    return read_ndjson(spark, out, StructType([*ENRICHED.fields, StructField("run_id", StringType(), True)]))


def export_enriched_ndjson_query(spark: SparkSession, folder: str) -> DataFrame:
    """Export enriched rows as NDJSON into a folder and read them back without loss."""
    ws = open_workspace(spark, "export", ())
    out = ws.folder("export")
    export_ndjson(with_sum(load(spark, folder, "messages")), out)
    return read_ndjson(spark, out)


def export_enriched_by_day_query(spark: SparkSession, folder: str) -> DataFrame:
    """Export enriched rows as NDJSON with one subfolder per event day; read everything back."""
    ws = open_workspace(spark, "export_day", ())
    out = ws.folder("export")
    rows = with_sum(load(spark, folder, "messages")).withColumn("day", F.to_date("timestamp"))
    export_ndjson(rows, out, partition_by=("day",))
    back = read_ndjson(spark, out, StructType(ENRICHED.fields + [StructField("day", DateType(), True)]))
    return back.select("day", *ENRICHED.fieldNames())


def upsert_latest_messages_query(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Merge the messages table into a keyed latest-state table batch by batch.

    The table is split into consecutive batches by its input partitions (file
    order); the last batch is merged twice to show that a re-merge changes
    nothing.
    """
    ws = open_workspace(spark, "upsert", ())
    table = create_state_table(spark, f"`{ws.database}`.`latest`", ws.folder("latest"))
    rows = load(spark, folder, "messages")
    parts = rows.rdd.getNumPartitions()
    step = max(1, -(-parts // batches))
    pid = F.spark_partition_id()
    bounds = list(range(0, parts, step))
    for lo in bounds + bounds[-1:]:
        merge_latest(rows.where((pid >= lo) & (pid < lo + step)), table)
    return read_state(spark, table)


def compact_messages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Store messages in many runs, merge their files, and repeat one run, which replaces just its own rows."""
    ws = open_workspace(spark, "compact", ("messages",))
    table = ws.tables["messages"]
    # One run for each day of the events, as a daily load has.
    day = F.coalesce(F.date_format("timestamp", "yyyy-MM-dd"), F.lit("no time"))
    rows = load(spark, folder, "messages").withColumn("day", day)
    days = [row["day"] for row in rows.select("day").distinct().orderBy("day").collect()]
    replace_runs(rows, table, "day", days)
    compact(spark, table)
    for run in days[:1]:
        append(rows.where(F.col("day") == run), table, run)
    return read_table(spark, table)


def event_family_rollup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic by event family and day, with subtotals."""
    return event_family_rollup(load(spark, folder, "messages"))


def message_value_history_query(spark: SparkSession, folder: str) -> DataFrame:
    """The values that each message name had, with the time for which each was valid."""
    return message_value_history(load(spark, folder, "messages"))
