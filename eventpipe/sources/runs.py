"""Runs of a flow table: many replaced in one job, merged into larger files, followed by streams.

A table that another job reads must be free to change: runs are repeated after
a fix, and small files are merged.  So a follower does not read the table's
files as a stream, where a replaced file would look like new rows.  It reads
the table's run log, which names each run whenever it was stored, and then
works on that run's rows as they are now.  A run named twice is worked on
twice with the same result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe.sources.tables import (
    MERGED,
    RUN_ID,
    WRITE_ID,
    current,
    partition_of,
    partitions,
    stored_rows,
    table_location,
    to_table_rows,
)

#: Rows that one file takes on average in a large partition.  The task that writes it sorts them in memory.
ROWS_PER_FILE = 1_000_000


def _by_partition(rows: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Shuffle rows so that a small partition of the table gets one file and a large one several.

    ``sizes`` has the number of rows of each ``_write_id``.  Each file of a large
    partition has a task of its own; small partitions are dealt over all others.
    """
    files = {name: -(-size // ROWS_PER_FILE) for name, size in sizes.items() if size > ROWS_PER_FILE}
    others = sum(size for name, size in sizes.items() if name not in files)
    tasks = max(-(-others // ROWS_PER_FILE), rows.sparkSession.sparkContext.defaultParallelism)
    task = F.pmod(F.xxhash64(WRITE_ID), F.lit(tasks))
    if files:
        starts = accumulate(files.values(), initial=tasks)
        first, count = (
            F.create_map(*(F.lit(item) for pair in pairs for item in pair))[F.col(WRITE_ID)]
            for pairs in (zip(files, starts), files.items())
        )
        task = F.coalesce(first + F.pmod(F.xxhash64(*rows.columns), count), task)
    return rows.repartitionById(tasks + sum(files.values()), task.cast("int"))


def replace_runs(df: DataFrame, table: str, run: str, runs: Iterable[str], sizes: dict[str, int] | None = None) -> None:
    """Replace all of ``runs`` in one write by the rows of ``df``, whose column ``run`` names each row's run.

    Runs without rows are cleared, and runs not named stay untouched.  ``sizes`` has
    the number of rows of each run that has any.  Without it ``df`` is read twice, so
    persist it if it is costly.
    """
    spark = df.sparkSession
    with_rows = dict(df.groupBy(run).count().collect()) if sizes is None else sizes
    runs = set(runs)
    if not with_rows.keys() <= runs:
        raise ValueError(f"rows of runs that are not to be replaced: {sorted(map(str, with_rows.keys() - runs))[:5]}")
    rows = to_table_rows(df.withColumn(RUN_ID, F.col(run)), table, hidden=(RUN_ID,))
    rows = rows.withColumn(WRITE_ID, F.col(RUN_ID))
    if with_rows:
        _by_partition(rows, with_rows).write.option("partitionOverwriteMode", "dynamic").insertInto(table, overwrite=True)
    clear_runs(spark, table, runs - with_rows.keys())


def clear_runs(spark: SparkSession, table: str, runs: Iterable[str]) -> None:
    """Remove the rows of some runs."""
    specs = [f"PARTITION ({partition_of(run)})" for run in sorted(runs)]
    if specs:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(specs)}")
        # Empty partitions hide rows that were merged earlier.
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(specs)}")


def delete_rows(spark: SparkSession, table: str, flagged: Callable[[DataFrame], DataFrame], flag: str) -> None:
    """Delete the rows for which the column ``flag``, added by ``flagged``, is true.

    Partitions without such rows are not written.  All others keep their other
    rows and runs.
    """
    rows = flagged(current(spark, table))
    counts = rows.groupBy(WRITE_ID).agg(F.count_if(flag).alias("gone"), F.count_if(~F.col(flag)).alias("left"))
    left = dict(counts.where("gone > 0").select(WRITE_ID, "left").collect())
    sizes = {name: size for name, size in left.items() if size}
    if sizes:
        # A dynamic overwrite reads a partition to the end before it replaces it.
        others = rows.where(F.col(WRITE_ID).isin(sorted(sizes)) & ~F.col(flag)).drop(flag)
        _by_partition(others, sizes).write.option("partitionOverwriteMode", "dynamic").insertInto(table, overwrite=True)
    clear_runs(spark, table, left.keys() - sizes.keys())


def run_rows(spark: SparkSession, table: str, runs: list[str]) -> DataFrame:
    """The present rows of some runs, with ``_run_id``.

    A run that is being replaced meanwhile may lack rows; it is then logged again.
    """
    rows = stored_rows(spark, table)
    place = F.col(WRITE_ID).isin(runs) | F.col(WRITE_ID).startswith(MERGED)
    return rows.where(place & F.col(RUN_ID).isin(runs)).drop(WRITE_ID)


def _log_folder(spark: SparkSession, table: str) -> str:
    return f"{table_location(spark, table)}-runs"


def log_runs(spark: SparkSession, table: str, runs: list[str]) -> None:
    """Tell followers that ``runs`` were stored, replaced or cleared; call it after the write."""
    rows = spark.createDataFrame([(run,) for run in runs], "run string").coalesce(1)
    rows.write.mode("append").parquet(_log_folder(spark, table))


def follow_runs(spark: SparkSession, table: str, most_files: int = 1000) -> DataFrame:
    """A stream of ``run``: the runs of a table as they are logged, from the first one on."""
    log_runs(spark, table, [])
    reader = spark.readStream.schema("run string").option("maxFilesPerTrigger", most_files)
    return reader.parquet(_log_folder(spark, table))


def compact(spark: SparkSession, table: str) -> list[str]:
    """Merge the files of all runs stored since the last time, and keep each row's run.

    The merged files are written first, to a new folder, and are hidden while the
    runs still have partitions of their own.  Dropping these then switches one run
    after the other to its merged rows.  Stopped anywhere, the table therefore
    has each row once, and calling this again completes the work.  Runs that were
    merged before and repeated since replace their rows in the same merged
    partition; only such partitions are written anew.  Their earlier folders stay
    on disk for readers that still use them; they are returned, to be deleted later.

    Don't repeat runs while this works on them.
    """
    own = [name for name in partitions(spark, table) if not name.startswith(MERGED)]
    if not own:
        return []
    rows = current(spark, table)
    is_merged = F.col(WRITE_ID).startswith(MERGED)
    # Runs merged before and repeated since go back to the merged partition that has their old rows.
    homes = dict(rows.where(is_merged & F.col(RUN_ID).isin(own)).select(RUN_ID, WRITE_ID).distinct().collect())
    new = f"{MERGED}{uuid.uuid4().hex}"
    home = F.create_map(*(F.lit(item) for pair in homes.items() for item in pair))[F.col(RUN_ID)] if homes else F.lit(None)
    fresh = rows.where(~is_merged).withColumn(WRITE_ID, F.coalesce(home, F.lit(new)))
    others = rows.where(F.col(WRITE_ID).isin(sorted(set(homes.values()))) & ~F.col(RUN_ID).isin(own))
    merged = fresh.unionByName(others)
    sizes = dict(merged.groupBy(WRITE_ID).count().collect())
    if sizes:
        folder = f"{table_location(spark, table)}-merged/{uuid.uuid4().hex}"
        # Sorted by run, so that a reader of one run skips most of the files.
        _by_partition(merged, sizes).sortWithinPartitions(WRITE_ID, RUN_ID).write.partitionBy(WRITE_ID).parquet(folder)
    replaced = []
    for name in sorted({*homes.values(), *sizes}):
        place = f"'{folder}/{WRITE_ID}={name}'" if name in sizes else None
        if name == new:
            spark.sql(f"ALTER TABLE {table} ADD PARTITION ({partition_of(name)}) LOCATION {place}")
        elif place:
            details = spark.sql(f"DESCRIBE TABLE EXTENDED {table} PARTITION ({partition_of(name)})")
            replaced.append(details.where("col_name = 'Location'").first()["data_type"])
            spark.sql(f"ALTER TABLE {table} PARTITION ({partition_of(name)}) SET LOCATION {place}")
        else:
            spark.sql(f"ALTER TABLE {table} DROP PARTITION ({partition_of(name)})")
    spark.sql(f"ALTER TABLE {table} DROP " + ", ".join(f"PARTITION ({partition_of(name)})" for name in own))
    return replaced
