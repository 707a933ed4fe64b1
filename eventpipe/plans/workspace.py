"""A fresh database, table set and folder for one job run."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from eventpipe.session import configure, new_database, work_dir
from eventpipe.sources.landed import read_landed
from eventpipe.sources.tables import create_tables


@dataclass
class Workspace:
    """Where one run writes: its tables (by short name) and a root folder."""

    spark: SparkSession
    root: str
    database: str
    tables: dict[str, str] = field(default_factory=dict)

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def open_workspace(
    spark: SparkSession,
    label: str,
    tables: tuple[str, ...] = ("raw", "messages", "errors", "enriched", "parse_metrics"),
) -> Workspace:
    """Create a new database with empty flow tables under a new work folder."""
    configure(spark)
    root = work_dir(spark, label)
    database = new_database(spark, label)
    created = create_tables(spark, database, f"{root}/warehouse", tables)
    return Workspace(spark, root, database, created)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Configure the session and read a landed table with its declared schema."""
    configure(spark)
    return read_landed(spark, folder, name)
