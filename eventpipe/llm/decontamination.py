"""Find documents that contain benchmark items, also edited or paraphrased ones.

All word n-grams of the items are seeds.  A document that holds a seed is
aligned with the seed's item by the Smith-Waterman algorithm on words, and the
alignment's score tells a copy with edits from a chance hit.

No seed is left out for being common or rare: in an edited copy any of them
may be the only one that the edits spared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpipe.llm.scratch import kept, maybe_in, membership_filter
from eventpipe.llm.words import slices, words_of

#: Words in a seed.
SEED_WORDS = 3
#: Items are aligned in pieces of so many words, each starting half a piece after the one before.
PIECE = 64
#: Share of the highest possible score that makes an alignment a copy.
LEAST_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
#: Pairs that are aligned together.
TOGETHER = 256


def align_all(items: list[np.ndarray], texts: list[np.ndarray]) -> np.ndarray:
    """The Smith-Waterman scores of pairs of word sequences as shares of each item's score with itself.

    Only the length of the item's longest unmatched end and edits lower it, so
    an exact copy anywhere in a text scores 1.
    """
    sizes = np.array([len(item) for item in items])
    # One column for each pair.  The fill values match nothing, so they never raise a score.
    words = np.zeros((max(sizes, default=0), len(items)), dtype=np.int64)
    text = np.ones((max(map(len, texts), default=0), len(items)), dtype=np.int64)
    for k, (item, other) in enumerate(zip(items, texts)):
        words[: len(item), k], text[: len(other), k] = item, other
    rise = np.arange(len(text) + 1, dtype=np.int32)[:, None] * np.int32(-GAP)
    row, best = np.zeros((len(text) + 1, len(items)), dtype=np.int32), np.zeros(len(items), dtype=np.int32)
    for word in words:
        new = np.zeros_like(row)
        new[1:] = np.maximum(row[:-1] + np.where(text == word, np.int32(MATCH), np.int32(MISMATCH)), row[1:] + np.int32(GAP))
        # A gap in the item costs the same per word, so its best start is a running maximum.
        row = np.maximum(np.maximum.accumulate(np.maximum(new, 0) + rise) - rise, 0)
        best = np.maximum(best, row.max(axis=0))
    return best / (MATCH * np.maximum(sizes, 1))


def align(item: np.ndarray, text: np.ndarray) -> float:
    """The score of one pair, as :func:`align_all` gives it."""
    return float(align_all([item], [text])[0])


def _pieces(items: DataFrame) -> DataFrame:
    """Each item's pieces as (item, piece, words, grams), the last one reaching the item's end."""
    kind = items.schema["item"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for start, stop in slices(batch.column("text")):
                words = words_of(batch.column("text").slice(start, stop - start))
                grams, bounds = words.grams(SEED_WORDS)
                rows = []
                for i in range(stop - start):
                    own, seeds = words.hash[words.first[i] : words.first[i + 1]], grams[bounds[i] : bounds[i + 1]]
                    for k, at in enumerate(range(0, max(len(own) - PIECE // 2, 1), PIECE // 2)):
                        if len(seeds):
                            cut = seeds[at : at + PIECE - SEED_WORDS + 1].view(np.int64)
                            rows.append((batch.column("item")[start + i].as_py(), k, own[at : at + PIECE].view(np.int64), cut))
                if rows:
                    item, piece, own, seeds = zip(*rows)
                    longs = pa.list_(pa.int64())
                    yield pa.record_batch(
                        [pa.array(item, batch.column("item").type), pa.array(piece, pa.int32()), pa.array(own, longs), pa.array(seeds, longs)],
                        names=["item", "piece", "words", "grams"],
                    )

    return items.mapInArrow(run, f"item {kind}, piece int, words array<bigint>, grams array<bigint>")


def _stretches(docs: DataFrame, wanted) -> DataFrame:
    """Stretches of text around possible seeds: (id, at, words, grams).

    A text is cut every ``PIECE`` words; a stretch is one cut with its two
    neighbours, so it holds all of any piece that has a seed in the cut.
    """
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for start, stop in slices(batch.column("text")):
                words = words_of(batch.column("text").slice(start, stop - start))
                grams, bounds = words.grams(SEED_WORDS)
                hits = np.flatnonzero(maybe_in(wanted.value, grams))
                text = np.searchsorted(bounds, hits, side="right") - 1
                cut = (hits - bounds[text]) // PIECE
                edges = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(cut, prepend=-1))
                if not len(hits):
                    continue
                rows = []
                for low, high in zip(edges, [*edges[1:], len(hits)]):
                    first, last = words.first[text[low]], words.first[text[low] + 1]
                    at = first + cut[low] * PIECE
                    around = words.hash[max(at - PIECE - PIECE // 4, first) : min(at + 2 * PIECE + PIECE // 4, last)]
                    rows.append((int(cut[low]) * PIECE, around.view(np.int64), np.unique(grams[hits[low:high]]).view(np.int64)))
                at, around, seeds = zip(*rows)
                longs = pa.list_(pa.int64())
                ids = batch.column("id").take(pa.array(start + text[edges]))
                yield pa.record_batch([ids, pa.array(at, pa.int64()), pa.array(around, longs), pa.array(seeds, longs)], names=["id", "at", "words", "grams"])

    return docs.mapInArrow(run, f"id {kind}, at bigint, words array<bigint>, grams array<bigint>")


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    least_score: float = LEAST_SCORE,
) -> DataFrame:
    """List the benchmark items that documents contain: (id column, item column, ``score``, ``at``).

    ``score`` is that of the item's best aligned piece, from ``least_score`` to
    1 for an exact copy, and ``at`` is about the word where it starts.  Case
    is ignored.  Null texts and items, and items under three words, match
    nothing.  Rows with a null id are searched too and reported with a null id.
    Other columns are ignored, whatever their names.
    """
    context = docs.sparkSession.sparkContext
    docs = docs.select(F.col(id_column).alias("id"), F.lower(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).alias("item"), F.lower(item_text_column).alias("text"))
    pieces = kept(_pieces(items.where("text IS NOT NULL")).distinct(), "benchmark-pieces")

    seeds = kept(pieces.select("item", "piece", F.explode("grams").alias("gram")).distinct(), "seeds")

    stretches = _stretches(docs, context.broadcast(membership_filter(seeds, "gram")))
    stretches = kept(stretches.withColumn("stretch", F.monotonically_increasing_id()), "stretches")
    hits = stretches.select("stretch", F.explode("grams").alias("gram")).join(seeds, "gram")
    pairs = hits.select("stretch", "item", "piece").distinct()
    pairs = pairs.join(stretches.drop("grams"), "stretch")
    pairs = pairs.join(pieces.select("item", "piece", F.col("words").alias("item_words")), ["item", "piece"])

    @F.pandas_udf("double")
    def score(item_words, words):
        import pandas as pd

        parts = [slice(i, i + TOGETHER) for i in range(0, len(words), TOGETHER)]
        return pd.Series(np.concatenate([align_all(list(item_words[p]), list(words[p])) for p in parts] or [[]]), dtype=float)

    scored = pairs.select("id", "item", "at", score("item_words", "words").alias("score"))
    best = scored.where(F.col("score") >= least_score).groupBy("id", "item").agg(
        F.max("score").alias("score"), F.max_by("at", F.struct("score", -F.col("at"))).alias("at")
    )
    return best.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "score", "at")
