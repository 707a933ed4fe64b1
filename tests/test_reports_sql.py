"""Report operators compared with the DuckDB statements kept beside them."""

from __future__ import annotations

import pytest

from compare import duckdb_rows, same_rows
from eventpipe.operators import message_reports as mr
from eventpipe.operators import stage_reports as sr, topic_reports as tr
from eventpipe.operators.enrich import with_sum
from eventpipe.operators.outliers import NUMBER_FLOAT_OUTLIERS_SQL, number_float_outliers
from eventpipe.sources.landed import read_landed


def _m(fn):
    return lambda spark, folder: fn(read_landed(spark, folder, "messages"))


def _t(fn):
    return lambda spark, folder: fn(read_landed(spark, folder, "topic_messages"))


def _e(fn):
    return lambda spark, folder: fn(read_landed(spark, folder, "errors"))


CASES = {
    "enrich_sum": (_m(with_sum), mr.ENRICH_SUM_SQL),
    "daily_sum_totals": (_m(mr.daily_sum_totals), mr.DAILY_SUM_TOTALS_SQL),
    "hourly_message_volume": (_m(mr.hourly_message_volume), mr.HOURLY_MESSAGE_VOLUME_SQL),
    "duplicate_message_rows": (_m(mr.duplicate_message_rows), mr.DUPLICATE_MESSAGE_ROWS_SQL),
    "latest_per_message": (_m(mr.latest_per_message), mr.LATEST_PER_MESSAGE_SQL),
    "message_stats_by_name": (_m(mr.message_stats_by_name), mr.MESSAGE_STATS_BY_NAME_SQL),
    "top_messages_daily": (_m(mr.top_messages_daily), mr.TOP_MESSAGES_DAILY_SQL),
    "latest_three_per_message": (_m(mr.latest_three_per_message), mr.LATEST_THREE_PER_MESSAGE_SQL),
    "running_totals_per_message": (_m(mr.running_totals_per_message), mr.RUNNING_TOTALS_PER_MESSAGE_SQL),
    "rolling_float_average_24h": (_m(mr.rolling_float_average_24h), mr.ROLLING_FLOAT_AVERAGE_24H_SQL),
    "silent_message_gaps": (_m(mr.silent_message_gaps), mr.SILENT_MESSAGE_GAPS_SQL),
    "name_variants": (_m(mr.name_variants), mr.NAME_VARIANTS_SQL),
    "session_activity": (_m(mr.session_activity), mr.SESSION_ACTIVITY_SQL),
    "number_float_outliers": (_m(number_float_outliers), NUMBER_FLOAT_OUTLIERS_SQL),
    "duplicate_deliveries": (_t(tr.duplicate_deliveries), tr.DUPLICATE_DELIVERIES_SQL),
    "payload_size_histogram": (_t(tr.payload_size_histogram), tr.PAYLOAD_SIZE_HISTOGRAM_SQL),
    "classify_dead_letters": (_e(sr.classify_dead_letters), sr.CLASSIFY_DEAD_LETTERS_SQL),
    "dead_letter_daily": (_e(sr.dead_letter_daily), sr.DEAD_LETTER_DAILY_SQL),
    "error_text_drift": (_e(sr.error_text_drift), sr.ERROR_TEXT_DRIFT_SQL),
    "archive_topic_reconciliation": (
        lambda spark, folder: tr.archive_topic_reconciliation(
            read_landed(spark, folder, "raw_archive"), read_landed(spark, folder, "topic_messages")
        ),
        tr.ARCHIVE_TOPIC_RECONCILIATION_SQL,
    ),
    "daily_table_counts": (
        lambda spark, folder: sr.daily_table_counts(
            *[read_landed(spark, folder, n) for n in ("requests", "raw_archive", "topic_messages", "messages", "errors")]
        ),
        sr.DAILY_TABLE_COUNTS_SQL,
    ),
}


@pytest.mark.parametrize("folder_fixture", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    build, sql = CASES[name]
    spark_rows = build(spark, folder).collect()
    ok, why = same_rows(spark_rows, duckdb_rows(folder, sql))
    assert ok, why


def test_dedup_topic_keeps_one_row_per_id(spark, odd):
    topic = read_landed(spark, odd, "topic_messages")
    out = tr.dedup_deliveries(topic)
    assert out.count() == topic.select("message_id").distinct().count()
    copies = out.join(topic.select("message_id", "publish_time").distinct(), ["message_id", "publish_time"])
    assert copies.count() == out.count()
