"""Catalog tables of the flow, with replay-safe appends.

Each table is a Parquet table partitioned by a hidden ``_write_id`` column.
``append`` overwrites exactly its own ``_write_id`` partition, so rerunning a
job run or a streaming micro-batch with the same id replaces its rows, also
when there are none any more, and every other run's rows are untouched.

``_run_id`` names the run that a row belongs to.  It stays when the rows of many
runs are merged into one partition (see ``eventpipe.sources.runs``); a run that
is then repeated has a partition of its own again, which hides its merged rows.
``read_table`` leaves out both columns and hidden rows.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventpipe.schemas import TABLES

WRITE_ID = "_write_id"
RUN_ID = "_run_id"
#: Start of the names of partitions that hold the rows of many runs.
MERGED = "merged-"
# Columns a table requires; a null there fails the write.
REQUIRED = {"raw": ("timestamp", "raw")}


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_tables(
    spark: SparkSession,
    database: str,
    location: str,
    names: tuple[str, ...] = ("raw", "messages", "errors", "enriched", "parse_metrics"),
) -> dict[str, str]:
    """Create a database and the flow's empty typed tables under ``location``.

    Returns the qualified name of each table.  Existing tables are kept.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location.rstrip('/')}'")
    return {name: create_table(spark, database, name, TABLES[name]) for name in names}


def create_table(spark: SparkSession, database: str, name: str, schema: StructType) -> str:
    """Create one table in the database's folder, with the flow's hidden columns."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_ddl(schema)}, `{RUN_ID}` string, `{WRITE_ID}` string) "
        f"USING parquet PARTITIONED BY (`{WRITE_ID}`)"
    )
    return f"{database}.{name}"


def add_columns(spark: SparkSession, table: str, schema: StructType) -> None:
    """Add the columns of ``schema`` that a flow table lacks; they are null in all rows stored before.

    Writers that don't know them yet must fill them with null or stop meanwhile.
    """
    known = spark.table(table).columns
    new = StructType([field for field in schema.fields if field.name not in known])
    if new.fields:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_ddl(new)})")


def table_location(spark: SparkSession, table: str) -> str:
    """The storage folder of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def partitions(spark: SparkSession, table: str) -> list[str]:
    """The ``_write_id`` of every partition, also of those without rows."""
    return [unquote(row[0].split("=", 1)[1]) for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]


def current(spark: SparkSession, table: str) -> DataFrame:
    """A catalog table with the files that it has now: another session, such as a stream's, may have replaced some."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def stored_rows(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a flow table with its hidden columns, without merged rows of runs repeated since."""
    rows = current(spark, table)
    names = partitions(spark, table)
    repeated = [name for name in names if not name.startswith(MERGED)]
    if len(repeated) == len(names):
        return rows
    return rows.where(~F.col(WRITE_ID).startswith(MERGED) | ~F.col(RUN_ID).isin(repeated))


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """A flow table without its hidden columns."""
    return stored_rows(spark, table).drop(WRITE_ID, RUN_ID)


def conform(df: DataFrame, schema: StructType, required: tuple[str, ...] = ()) -> DataFrame:
    """Select columns in table order with the table's types.

    A null in a required column raises an error when the write runs.
    """
    cols = []
    for f in schema.fields:
        col = F.col(f.name).cast(f.dataType)
        if f.name in required:
            col = F.when(col.isNull(), F.raise_error(F.lit(f"required column {f.name} is null"))).otherwise(col)
            col = col.cast(f.dataType)
        cols.append(col.alias(f.name))
    return df.select(*cols)


def append(df: DataFrame, table: str, write_id: str) -> None:
    """Append ``df`` to an existing flow table under ``write_id``.

    Never creates the table: a missing table fails the job.  Columns are
    matched by name and cast to the table's types; rows written earlier under
    the same ``write_id`` are replaced.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        raise RuntimeError(f"destination table {table} does not exist")
    if write_id.startswith(MERGED):
        raise ValueError(f"run ids must not start with {MERGED}")
    out = to_table_rows(df.withColumn(RUN_ID, F.lit(write_id)), table, hidden=(RUN_ID,))
    partition = partition_of(write_id)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({partition}) SELECT * FROM {{rows}}", rows=out)
    # A run without rows keeps its partition, which hides rows of it merged earlier.
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({partition})")


def partition_of(write_id: str) -> str:
    """A partition as SQL."""
    quoted = write_id.replace("\\", "\\\\").replace("'", "\\'")
    return f"`{WRITE_ID}` = '{quoted}'"


def to_table_rows(df: DataFrame, table: str, hidden: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the columns and types of a flow table, and those of its hidden columns that ``hidden`` names."""
    left_out = {WRITE_ID, RUN_ID} - set(hidden)
    schema = StructType([f for f in df.sparkSession.table(table).schema.fields if f.name not in left_out])
    return conform(df, schema, REQUIRED.get(table.split(".")[-1].strip("`"), ()))


def rows_of_write(spark: SparkSession, table: str, write_id: str) -> DataFrame:
    """The rows one run or micro-batch wrote, read from its partition, or from merged ones once it has none."""
    own = write_id in partitions(spark, table)
    place = F.col(WRITE_ID) == write_id if own else F.col(WRITE_ID).startswith(MERGED) & (F.col(RUN_ID) == write_id)
    return current(spark, table).where(place).drop(WRITE_ID, RUN_ID)
