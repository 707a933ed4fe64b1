"""Stable placement of documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table.  Shards take turns claiming their next free slot until the table is
full, so all own nearly the same number of slots, and adding or removing a
shard moves few documents between the others.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots in the table: a prime, and over 100 for each of up to 655 shards.
SLOTS = 65537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index in ``shards`` that owns each slot.  Shard names must be distinct."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("there must be from one to as many distinct shards as slots")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    seeds = [int.from_bytes(hashlib.sha256(name.encode()).digest()[:16], "big") for name in shards]
    place, step = [s % slots for s in seeds], [(s >> 64) % (slots - 1) + 1 for s in seeds]
    owner, left = [-1] * slots, slots
    while left:
        for shard in range(min(len(shards), left)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owner[place[shard]] = shard
            left -= 1
    return owner


def assign_shards(docs: DataFrame, shards: list[str], key_column: str = "doc_id", to: str = "shard", slots: int = SLOTS) -> DataFrame:
    """Add the name of each row's shard in the column ``to``, which is replaced if it exists.

    Equal keys share a shard; a null key counts as a key of its own.  The table
    has ``slots`` rows whatever the data's size, so it is broadcast.
    """
    owners = pa.table({"_slot": range(slots), "_shard": [shards[i] for i in lookup_table(shards, slots)]})
    owners = F.broadcast(docs.sparkSession.createDataFrame(owners))
    slot = F.pmod(F.xxhash64(F.col(key_column).cast("string")), F.lit(slots))
    others = [c for c in docs.columns if c != to]
    placed = docs.withColumn("_slot", slot).join(owners, "_slot")
    return placed.select(*others, F.col("_shard").alias(to))
