"""Newline-delimited JSON exports that read back without loss.

Timestamps are written with microseconds and an explicit UTC offset, null
fields are written as ``null`` rather than dropped, and NaN and infinities
are written as the strings Spark reads back into doubles.  Part files are
compressed with gzip, as repeated field names and times take most of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventpipe.schemas import ENRICHED

# Microsecond timestamps with an explicit offset (Z for UTC).
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_ndjson(
    df: DataFrame,
    folder: str,
    single_file: bool = False,
    partition_by: tuple[str, ...] = (),
    keep_other_partitions: bool = False,
    compression: str = "gzip",
) -> None:
    """Write ``df`` as NDJSON into ``folder``, replacing what the folder held.

    ``single_file`` funnels the rows through one task into one part file;
    leave it off for large tables.  ``partition_by`` writes one subfolder per
    value of those columns; with ``keep_other_partitions`` only subfolders that
    get rows are replaced.  ``compression="none"`` writes plain text.
    """
    out = df.coalesce(1) if single_file else df
    writer = (
        out.write.mode("overwrite")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("ignoreNullFields", "false")
        .option("compression", compression)
        .option("partitionOverwriteMode", "dynamic" if keep_other_partitions else "static")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(folder)


def read_ndjson(spark: SparkSession, folder: str, schema: StructType = ENRICHED) -> DataFrame:
    """Read an export back with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("allowNonNumericNumbers", "true")
        .option("mode", "FAILFAST")
        .json(folder)
    )
