"""Replay-safe micro-batch writes.

``foreachBatch`` reruns a micro-batch after a crash.  Each batch is written
under a write id made of the streaming query's id (stable across restarts
from one checkpoint, new for a new checkpoint) and the batch id, and
``eventpipe.sources.tables.append`` replaces rows of an existing write id, so
a replayed batch leaves no copies and a second stream never overwrites the
first one's rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The streaming query id stored in a checkpoint's ``metadata`` file."""
    line = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    return json.loads(line)["id"]


class BatchWriter:
    """A ``foreachBatch`` callback that hands each batch a stable write id."""

    def __init__(self, checkpoint: str, write: Callable[[DataFrame, str, int], None]):
        self.checkpoint = checkpoint
        self.write = write
        self._query_id: str | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self._query_id is None:
            self._query_id = query_id(batch.sparkSession, self.checkpoint)
        self.write(batch, f"{self._query_id}-{batch_id}", batch_id)


def start_batches(
    stream: DataFrame,
    checkpoint: str,
    write: Callable[[DataFrame, str, int], None],
    trigger: dict | None = None,
    output_mode: str = "append",
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start ``stream`` with a replay-safe ``foreachBatch`` writer.

    The default trigger drains what is available and stops.
    ``state_partitions`` sets the number of state-store partitions of a
    stateful stream when it first starts (later restarts keep the number
    recorded in the checkpoint); by default the session's shuffle partitions.
    """
    writer = (
        stream.writeStream.foreachBatch(BatchWriter(checkpoint, write))
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if state_partitions is None:
        return writer.start()
    return with_shuffle_partitions(stream.sparkSession, state_partitions, writer.start)


def with_shuffle_partitions(spark: SparkSession, partitions: int, start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a query with ``spark.sql.shuffle.partitions`` set, then restore the setting.

    A stream reads the setting when it plans its first batch, so the query's
    first batch is awaited before the setting is restored.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        query = start()
        while query.isActive and query.lastProgress is None and query.exception() is None:
            query.awaitTermination(0.2)
        return query
    finally:
        spark.conf.set(key, before)


def drain(*queries: StreamingQuery) -> None:
    """Wait until every query has processed all available input and stopped."""
    for query in queries:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise error
