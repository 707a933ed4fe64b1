"""Phrases whose words occur together far more often than their parts would by chance.

Most n-grams of a corpus are rare, and there are too many to count exactly.  A
first pass therefore keeps a Misra-Gries summary in each partition of the
n-grams' hashes.  Summaries of separate stretches of text merge, and one that
may hold more n-grams than the partition's occurrences divided by the least
count can lose only n-grams below that count.  A second pass counts the
survivors exactly, by their words.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventpipe.llm.scratch import FILTER_BITS, kept, maybe_in, membership_filter
from eventpipe.llm.words import Words, slices, words_of

#: Characters that no phrase goes across.
BREAKS = b".,;:!?\n\x0b\x0c\r"
LONGEST = 5
#: Bytes of text whose n-grams share one partition, on average.
PARTITION_BYTES = 1 << 23
#: N-grams or phrases that a task holds before it hands them on.
MOST_HELD = 1 << 21
MOST_PHRASES = 1 << 18


def _texts_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, Words]]:
    """Words of a batch of ``(lang, text)``, in slices of one language each."""
    for lang in batch["lang"].unique().to_pylist():
        texts = batch["text"].filter(pa.compute.equal(batch["lang"], lang))
        for first, stop in slices(texts):
            yield lang, words_of(texts[first:stop], breaks=BREAKS)


def _keys(lang: str, words: Words, n: int) -> np.ndarray:
    """64-bit hashes of all runs of ``n`` words in a language."""
    seed = int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")
    return words.grams(n)[0] ^ np.uint64(seed)


def _pack(values: np.ndarray) -> bytes:
    """Small numbers in as few bytes each as the largest needs, all first bytes together, then all second ones."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    width = data[0]
    values = np.zeros(((len(data) - 1) // width, 8), np.uint8)
    values[:, :width] = np.frombuffer(data, np.uint8, offset=1).reshape(width, -1).T
    return values.view("<u8").ravel()


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, in order, with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class Summary:
    """A Misra-Gries summary: at most ``capacity`` keys with counts that are too low by up to ``missed``."""

    def __init__(self, capacity: int):
        self.capacity, self.missed = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        keys, counts = add_up(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        if len(keys) > self.capacity:
            cut = int(np.partition(counts, -self.capacity - 1)[-self.capacity - 1])
            self.missed += cut
            keys, counts = keys[counts > cut], counts[counts > cut] - cut
        self.keys, self.counts = keys, counts

    def frequent(self, least: int) -> np.ndarray:
        """All keys that may have occurred ``least`` times."""
        return self.keys[self.counts + self.missed >= least]


def _survivors(docs: DataFrame, least: int) -> DataFrame:
    """``key``: the hashes, cut to their upper bits, of all n-grams of 2 to 5 words that may occur ``least`` times.

    N-grams that share the bits kept are counted as one here, which can only add survivors.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    partitions = size // PARTITION_BYTES + 1
    # Far more keys than there can be n-grams, and no fewer than the filter tells apart.
    bits = min(max(size.bit_length() + 10, FILTER_BITS), 63)

    edges = np.array([(i << bits) // partitions for i in range(partitions + 1)], np.uint64)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hand_on(held: list[np.ndarray]) -> pa.RecordBatch:
            keys = np.sort(np.concatenate(held))
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
            counts, keys = np.diff(first, append=len(keys)), keys[first]
            cuts = np.searchsorted(keys, edges).tolist()
            rows = [(part, keys[a:b], counts[a:b]) for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            # The occurrences come in rows of their own, to be read before all counts.
            parts = [part for part, _, _ in rows]
            nothing = [None] * len(rows)
            return pa.record_batch(
                {
                    "part": pa.array(parts * 2, pa.int32()),
                    "mass": pa.array([int(c.sum()) for _, _, c in rows] + nothing, pa.int64()),
                    "keys": pa.array(nothing + [_pack(np.diff(k, prepend=edges[part])) for part, k, _ in rows], pa.binary()),
                    "counts": pa.array(nothing + [_pack(c) for _, _, c in rows], pa.binary()),
                }
            )

        held, n_held = [], 0
        for batch in batches:
            for lang, words in _texts_by_language(batch):
                for n in range(2, LONGEST + 1):
                    held.append(_keys(lang, words, n) >> np.uint64(64 - bits))
                    n_held += len(held[-1])
                if n_held > MOST_HELD:
                    yield hand_on(held)
                    held, n_held = [], 0
        if n_held:
            yield hand_on(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(summary: Summary) -> pa.RecordBatch:
            return pa.record_batch({"key": (summary.frequent(least) << np.uint64(64 - bits)).view(np.int64)})

        part, mass, summary = None, 0, Summary(0)
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part:
                    yield found(summary)
                    part, mass, summary = row["part"], 0, Summary(0)
                if row["keys"] is None:
                    mass += row["mass"]
                    summary.capacity = mass // least + 1
                else:
                    keys = np.cumsum(_unpack(row["keys"])) + edges[part]
                    summary.merge(keys, _unpack(row["counts"]).astype(np.int64))
        yield found(summary)

    blocks = docs.mapInArrow(summarise, "part int, mass long, keys binary, counts binary")
    blocks = blocks.repartition(partitions, "part").sortWithinPartitions("part", F.col("keys").isNotNull())
    return blocks.mapInArrow(merge, "key long")


def count_phrases(docs: DataFrame, least: int = 100) -> DataFrame:
    """``(lang, phrase, times)``: all phrases of 1 to 5 words that occur ``least`` times, counted exactly.

    The empty phrase has the number of all words of its language, however few.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    # It only saves work: phrases that pass it wrongly are counted and then dropped.
    survivors = membership_filter(_survivors(docs, least), "key")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hand_on(held: dict[str, Counter[bytes]]) -> Iterator[pa.RecordBatch]:
            for lang, counts in held.items():
                phrases = pa.array(counts.keys(), pa.binary()).cast(pa.string())
                yield pa.record_batch(
                    {"lang": pa.array([lang] * len(counts), pa.string()), "phrase": phrases, "times": pa.array(counts.values(), pa.int64())}
                )

        held: dict[str, Counter[bytes]] = {}
        for batch in batches:
            for lang, words in _texts_by_language(batch):
                counts = held.setdefault(lang, Counter())
                counts[b""] += len(words.start)
                data = words.data.tobytes().lower()
                for n in range(1, LONGEST + 1):
                    keys, bounds = words.grams(n)
                    lengths = np.diff(bounds)
                    first = np.arange(len(keys)) + np.repeat(words.first[:-1] - bounds[:-1], lengths)
                    if n > 1:
                        there = maybe_in(survivors, _keys(lang, words, n))
                        keys, first = keys[there], first[there]
                    _, at, times = np.unique(keys, return_index=True, return_counts=True)
                    first = first[at]
                    spans = zip(words.start[first].tolist(), words.end[first + n - 1].tolist(), times.tolist())
                    for start, end, more in spans:
                        counts[b" ".join(data[start:end].split())] += more
            if sum(map(len, held.values())) > MOST_PHRASES:
                yield from hand_on(held)
                held = {}
        yield from hand_on(held)

    counts = docs.mapInArrow(count, "lang string, phrase string, times long")
    counts = counts.groupBy("lang", "phrase").agg(F.sum("times").alias("times"))
    return counts.where((F.col("times") >= least) | (F.col("phrase") == ""))


def collocations(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of each language, of 2 to 5 words that occur ``least`` times or more.

    A phrase of ``a`` occurrences scores ``1000 * a * n / (l * r)``, rounded
    down, where ``l`` and ``r`` are the occurrences of its two parts at the cut
    that scores lowest (the first of equal ones) and ``n`` is the number of all
    words of the language.  A phrase that only occurs inside a longer one is
    left out.  Ties go by occurrences, then by the phrase's bytes.

    Only A-Z are lower-cased.  Documents without text add nothing, those without
    a language have the language ``und``, and repeated documents count each
    time.  An empty table has no phrases.  Other columns are not looked at.
    """
    counts = kept(count_phrases(docs, least), "phrase-counts")
    words = F.split("phrase", " ")
    phrases = counts.where(F.size(words) > 1).withColumn("words", words)

    def part(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).select(
        "lang",
        "phrase",
        F.col("times").alias("a"),
        "cut",
        part(1, F.col("cut")).alias("left"),
        part(F.col("cut") + 1, F.size("words") - F.col("cut")).alias("right"),
    )
    for side, times in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("times").alias(times)), ["lang", side])
    cuts = cuts.join(counts.where("phrase = ''").select("lang", F.col("times").alias("n")), "lang")
    # Decimals of 38 digits hold the products, which can pass 64 bits.
    score = F.expr("(cast(1000 * a as decimal(20, 0)) * cast(n as decimal(18, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")

    # A phrase inside a longer one as frequent as itself also lies in such a one that is longer by one word.
    inner = F.array(part(1, F.size("words") - 1), part(2, F.size("words") - 1))
    inside = phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("times").alias("a"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.join(inside, ["lang", "phrase", "a"], "left_anti").withColumn("rank", F.row_number().over(best).cast("long"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
