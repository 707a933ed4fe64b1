"""Named queries over landed requests, and the batch ingest job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventpipe.operators import request_reports as rr
from eventpipe.operators.requests import request_status
from eventpipe.plans.jobs import run_ingest
from eventpipe.plans.workspace import load, open_workspace


def request_status_query(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of each landed request: 204, 500 (method) or 415 (not JSON), with the error text."""
    return request_status(load(spark, folder, "requests"))


def raw_archive_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows of accepted requests: arrival second and one-line JSON body."""
    return rr.raw_archive_rows(load(spark, folder, "requests"))


def content_type_status_query(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per content type and outcome, to find clients sending JSON under the wrong header."""
    return rr.content_type_status(load(spark, folder, "requests"))


def rejected_requests_daily_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected requests per day, status and method."""
    return rr.rejected_requests_daily(load(spark, folder, "requests"))


def request_throughput_minute_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute received, accepted and rejected requests."""
    return rr.request_throughput_minute(load(spark, folder, "requests"))


def retried_requests_query(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted requests that repeat an accepted body from at most 60 s earlier."""
    return rr.retried_requests(load(spark, folder, "requests"))


def ingest_requests_batch_query(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch ingest into a new ``raw`` table and topic folder; return request outcomes."""
    ws = open_workspace(spark, "ingest", ("raw",))
    return run_ingest(load(spark, folder, "requests"), ws.tables["raw"], ws.folder("topic"))
