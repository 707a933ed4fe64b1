"""Pack documents into training sequences of a fixed length by best fit.

Each document goes to the fullest sequence that still has room for it and that
holds neither a document of its source nor one of its duplicate cluster.  Bins
are ordered by the room they have left and carry bitmaps of their sources and
clusters; the search starts at the tightest bin and moves to its successors
until the bitmaps allow one.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpipe.llm.scratch import kept

#: Documents that are packed together, on average.  Groups are drawn by hash, so their number
#: grows with the data while each one stays small.
GROUP = 4000


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The bin of each item, longest items first; all lengths are from 1 to ``capacity``.

    A null source or cluster conflicts with nothing.
    """
    bits: dict = {}
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    rooms: list[tuple[int, int]] = []  # (room left, bin), in order
    masks: list[int] = []
    bins = [0] * len(lengths)
    for i in order:
        mask = 0
        for kind in (("source", sources[i]), ("cluster", clusters[i])):
            if kind[1] is not None:
                mask |= 1 << bits.setdefault(kind, len(bits))
        at = bisect_left(rooms, (lengths[i], -1))
        while at < len(rooms) and masks[rooms[at][1]] & mask:
            at += 1
        if at < len(rooms):
            room, chosen = rooms.pop(at)
        else:
            room, chosen = capacity, len(masks)
            masks.append(0)
        masks[chosen] |= mask
        bins[i] = chosen
        if room > lengths[i]:
            insort(rooms, (room - lengths[i], chosen))
    return bins


def plain_words(text_column: str) -> Column:
    """A text's words in lower case with one space between them; a null text has none."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text_column, F.lit(""))), "[ \\t-\\r]+", " "))


def pack(
    docs: DataFrame,
    capacity: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    cluster_column: str | None = None,
) -> DataFrame:
    """Assign every document's words to bins of ``capacity`` words, counting one more for the text's end.

    Returns (id column, ``piece``, ``start``, ``length``, ``bin``): a document
    longer than a bin is cut into pieces that fill bins of their own and a rest
    that is packed.  Rows with the same value in ``cluster_column`` form a
    duplicate cluster; without that column, texts that are equal but for case
    and white space do.  A null or empty text is an end alone, of no cluster.
    Every input row gets at least one piece; ``bin`` names are unique.
    """
    words = plain_words(text_column)
    cluster = F.xxhash64(words if cluster_column is None else F.col(cluster_column))
    clustered = words != "" if cluster_column is None else (words != "") & F.col(cluster_column).isNotNull()
    sizes = docs.select(
        F.col(id_column).alias("id"),
        F.col(source_column).cast("string").alias("source"),
        F.when(clustered, cluster).alias("cluster"),
        F.when(words == "", 1).otherwise(F.length(words) - F.length(F.translate(words, " ", "")) + 2).cast("long").alias("size"),
    )
    sizes = kept(sizes, "text-sizes")
    groups = sizes.count() // GROUP + 1
    group = F.pmod(F.xxhash64("id", "cluster", "size"), F.lit(groups))
    kind = docs.schema[id_column].dataType.simpleString()

    def run(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("id", "ascending"), ("size", "ascending"), ("cluster", "ascending"), ("source", "ascending")])
        sizes, number = rows["size"].to_pylist(), rows["group"][0].as_py()
        rests = [(size - 1) % capacity + 1 for size in sizes]
        bins = best_fit(rests, rows["source"].to_pylist(), rows["cluster"].to_pylist(), capacity)
        out, full = [], max(bins) + 1
        for i, (size, rest, own) in enumerate(zip(sizes, rests, bins)):
            whole = (size - rest) // capacity
            out += [(i, k, k * capacity, capacity, f"{number}-{full + k}") for k in range(whole)]
            out.append((i, whole, whole * capacity, rest, f"{number}-{own}"))
            full += whole
        row, piece, start, length, name = zip(*out)
        columns = [rows["id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64())]
        return pa.table([*columns, pa.array(name)], names=["id", "piece", "start", "length", "bin"])

    grouped = sizes.withColumn("group", group).groupBy("group")
    packed = grouped.applyInArrow(run, f"id {kind}, piece int, start bigint, length bigint, bin string")
    return packed.withColumnRenamed("id", id_column)
