"""Intermediate results in shared storage, and fixed-size filters built from them."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe.session import work_dir

#: Bits of a membership filter: 2**26 bits are 8 MiB wherever it is sent.
FILTER_BITS = 26
#: Spark's setting to delete a query's shuffle files when it ends, not when the driver collects garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, label: str) -> str:
    path = f"{work_dir(df.sparkSession, label)}/rows"
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, None)
    conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.unset(_CLEANUP) if before is None else conf.set(_CLEANUP, before)
    return path


def kept(df: DataFrame, label: str) -> DataFrame:
    """Write rows under the shared checkpoint folder and read them back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no recomputation of what came before.
    """
    return df.sparkSession.read.schema(df.schema).parquet(_write(df, label))


class Steps:
    """Intermediate results and broadcasts that are deleted when the ``with`` block ends.

    What is read from them has to be written or collected inside of the block.
    """

    def __enter__(self) -> Steps:
        self.written: list[tuple[SparkSession, str]] = []
        self.broadcasts: list[Broadcast] = []
        return self

    def kept(self, df: DataFrame, label: str) -> DataFrame:
        """Like :func:`kept`, until the block ends."""
        path = _write(df, label)
        self.written.append((df.sparkSession, path))
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def sent(self, spark: SparkSession, value: object) -> Broadcast:
        """Broadcast a value until the block ends; each machine has a copy of it on disk."""
        self.broadcasts.append(spark.sparkContext.broadcast(value))
        return self.broadcasts[-1]

    def __exit__(self, *error: object) -> None:
        for broadcast in self.broadcasts:
            broadcast.destroy()
        for spark, path in self.written:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def unused_names(df: DataFrame, *stems: str) -> list[str]:
    """Names for helper columns that ``df`` has no column of."""
    longest = max(map(len, df.columns), default=0)
    return [f"{stem}_{'_' * max(longest - len(stem), 0)}" for stem in stems]


def membership_filter(df: DataFrame, column: str) -> np.ndarray:
    """A bitmap of 2**26 bits of the 64-bit hashes in ``column``, for :func:`maybe_in`.

    It saves shuffling rows that an exact join would drop anyway.  Its size is
    fixed: with more values it lets more rows pass and the join does more, so
    results never depend on it.
    """
    word = F.shiftrightunsigned(column, 64 - FILTER_BITS + 6).alias("word")
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - FILTER_BITS}) & 63 as int))")
    words = df.groupBy(word).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def maybe_in(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False where an unsigned hash is surely not among the values of the filter."""
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return (bitmap[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
