"""Latest-state merges, partitioned export, and restartable ingest and enrich streams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventpipe.operators.enrich import with_sum
from eventpipe.operators.latest_state import create_state_table, merge_latest, read_state
from eventpipe.operators.message_reports import latest_per_message
from eventpipe.operators.request_reports import raw_archive_rows
from eventpipe.plans.workspace import open_workspace
from eventpipe.schemas import LANDED, MESSAGES
from eventpipe.sources.export import export_ndjson, read_ndjson
from eventpipe.sources.landed import read_landed
from eventpipe.sources.tables import read_table
from eventpipe.sources.topic import read_topic, subscribe
from eventpipe.streaming import jobs
from eventpipe.streaming.batches import drain

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def test_merge_rules_and_idempotent_remerge(spark):
    ws = open_workspace(spark, "merge", ())
    table = create_state_table(spark, f"`{ws.database}`.`latest`", ws.folder("latest"))
    first = spark.createDataFrame(
        [("a", 1, 1.0, T0), ("b", 1, 1.0, None), ("c", 1, 1.0, T0), (None, 9, 9.0, T0)], MESSAGES
    )
    second = spark.createDataFrame(
        [
            ("a", 2, 2.0, T0 + dt.timedelta(hours=1)),  # newer replaces
            ("b", 2, 2.0, T0),  # a time replaces a null time
            ("c", 3, 3.0, None),  # a null time never replaces a time
            ("d", 4, 4.0, None),
        ],
        MESSAGES,
    )
    merge_latest(first, table)
    merge_latest(second, table)
    state = {r.message: (r.number_int, r.timestamp) for r in read_state(spark, table).collect()}
    assert state == {"a": (2, T0 + dt.timedelta(hours=1)), "b": (2, T0), "c": (1, T0), "d": (4, None)}
    merge_latest(second, table)
    assert {r.message: (r.number_int, r.timestamp) for r in read_state(spark, table).collect()} == state


def test_merged_state_equals_latest_per_message(spark, odd):
    ws = open_workspace(spark, "merge_odd", ())
    table = create_state_table(spark, f"`{ws.database}`.`latest`", ws.folder("latest"))
    messages = read_landed(spark, odd, "messages")
    # Three batches by day of month; rows without a timestamp go in the first.
    day = F.coalesce(F.dayofmonth("timestamp"), F.lit(0))
    for lo, hi in ((0, 3), (3, 7), (7, 100)):
        merge_latest(messages.where((day >= lo) & (day < hi)), table)
    got = {r.message: r.timestamp for r in read_state(spark, table).collect()}
    want = {r.message: r.timestamp for r in latest_per_message(messages).collect()}
    assert got == want


def test_export_by_day_puts_each_row_in_one_folder(spark, small):
    ws = open_workspace(spark, "by_day", ())
    rows = with_sum(read_landed(spark, small, "messages")).withColumn("day", F.to_date("timestamp"))
    export_ndjson(rows, ws.folder("export"), partition_by=("day",))
    schema = read_landed(spark, small, "messages").schema
    from pyspark.sql.types import DateType, DoubleType, StructField, StructType

    back = read_ndjson(
        spark, ws.folder("export"), StructType([*schema.fields, StructField("sum", DoubleType()), StructField("day", DateType())])
    )
    assert back.count() == rows.count()
    mismatched = back.where(~F.col("day").eqNullSafe(F.to_date("timestamp"))).count()
    assert mismatched == 0


def test_ingest_stream_restarts_without_loss_or_copies(spark, small):
    ws = open_workspace(spark, "ingest_stream", ("raw",))
    source = ws.folder("requests")
    read_landed(spark, small, "requests").repartitionByRange(3, "received_at").write.mode("append").parquet(source)
    for _ in range(2):
        stream = subscribe(spark, source, LANDED["requests"], 1)
        drain(*jobs.start_ingest(stream, ws.tables["raw"], ws.folder("topic"), ws.checkpoint("ingest")))
    expected = raw_archive_rows(read_landed(spark, small, "requests")).select("timestamp", "raw")
    got = read_table(spark, ws.tables["raw"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    published = sorted(bytes(r.value) for r in read_topic(spark, ws.folder("topic")).collect())
    assert published == sorted(r.raw.encode("utf-8") for r in expected.collect())


def test_enrich_stream_appends_each_row_once(spark, small):
    ws = open_workspace(spark, "enrich_stream", ("enriched",))
    source = ws.folder("messages")
    read_landed(spark, small, "messages").repartitionByRange(3, "timestamp").write.mode("append").parquet(source)
    for _ in range(2):
        drain(jobs.start_enrich(subscribe(spark, source, MESSAGES, 1), ws.tables["enriched"], ws.checkpoint("enrich")))
    assert read_table(spark, ws.tables["enriched"]).count() == read_landed(spark, small, "messages").count()


def test_an_export_takes_less_space_than_its_text(spark, tmp_path):
    rows = spark.range(5000).selectExpr("'sensor' AS message", "id AS number_int", "0.5D AS number_float")
    export_ndjson(rows, str(tmp_path / "out"))
    stored = sum(part.stat().st_size for part in (tmp_path / "out").glob("part-*"))
    assert 0 < 3 * stored < sum(len(line) for line in rows.toJSON().collect())
