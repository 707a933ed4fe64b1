"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

import eventpipe

DATA_DIR = os.environ["TEST_DATA_DIR"]

# Collected Spark timestamps are naive local times; make local time UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eventpipe-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("eventpipe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    eventpipe.configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_folder("odd")
