"""Language-model scores from a Katz backoff model over runs of up to three words.

Seen runs keep a Good-Turing discounted share of their context's count.  What
the discounts free in each context goes to the words not seen there, in
proportion to their probability after the context's last word alone, with a
weight that makes every context's probabilities sum to exactly 1.  As Katz
proposed, pairs and triples that occur once count as not seen.

A word's probability backs off recursively: from the triple to the pair to the
word.  In logarithms each step only adds a term, so every run of words has one
value of its own, and a text's score is the sum of its runs' values:

* a word: its own probability, and its weight as a context;
* a seen pair or triple: its probability less what backing off would have
  given, and its weight as a context.

The values stay in tables that Spark partitions.  Tasks get a bounded number of
the most frequent ones, which settles most runs without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpipe.llm.scratch import Steps, kept, maybe_in, membership_filter, unused_names
from eventpipe.llm.words import mix, slices, words_of

#: Counts up to this one are discounted.
MOST_DISCOUNTED = 5
#: Pairs and triples with fewer occurrences count as not seen.
LEAST_SEEN = 2
#: Values that are sent to every task, 24 bytes each.  What remains is rare enough to be grouped by run.
MOST_SENT = 1 << 19
#: Stand for a text's start as a context and for its end as a token.
START, END = 1, 2
#: Bytes of text whose runs are counted together before they are shuffled, and in one group after that.
_SLICE, _GROUP = 1 << 22, 1 << 24
#: Texts are scored in so many passes; the shuffle files of one are deleted before the next one starts.
_PASSES = 2
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _runs(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Each text's words between a start and an end: their texts, and hashes of runs of one to three with their places."""
    words = words_of(texts)
    lengths = np.diff(words.first) + 2
    owner = np.repeat(np.arange(len(texts)), lengths)
    chain = np.full(len(owner), END, dtype=np.uint64)
    ends = np.cumsum(lengths)
    chain[ends - lengths] = START
    inner = np.ones(len(owner), dtype=bool)
    inner[ends - lengths] = inner[ends - 1] = False
    chain[inner] = words.hash
    pairs = mix(chain[:-1] * _FACTOR + chain[1:])
    triples = mix(pairs[:-1] * _FACTOR + chain[2:] + np.uint64(3))
    places = [np.arange(len(chain)), np.flatnonzero(owner[:-1] == owner[1:]), np.flatnonzero(owner[:-2] == owner[2:])]
    return owner, [chain, pairs, triples], places


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values in order, a place of each, and how often each one occurs."""
    order = np.argsort(values)
    ordered = values[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(values)])
    return ordered[first], order[first], np.diff(first, append=len(values))


def _kinds(owner: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each word the kind of its text, from 0 to 15, which only depends on the text's words."""
    sums = np.add.reduceat(words, np.flatnonzero(np.diff(owner, prepend=-1))) if len(words) else words
    return (mix(sums) >> np.uint64(60))[owner]


def _parts(batches, *columns: str) -> Iterator[list[pa.Array]]:
    """Slices of the batches' columns, the first of which has texts."""
    for batch in batches:
        for start, stop in slices(batch.column(columns[0]), _SLICE):
            yield [batch.column(c).slice(start, stop - start) for c in columns]


def _word_counts(texts: DataFrame) -> DataFrame:
    def run(batches):
        for (part,) in _parts(batches, "text"):
            values, counts = np.unique(_runs(part)[1][0], return_counts=True)
            yield pa.record_batch({"run": values.view(np.int64), "n": counts})

    return texts.mapInArrow(run, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n"))


def _packed(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones and so on: those of sorted values compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unpacked(block: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(block, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _column(blocks: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([_unpacked(block, kind) for block in blocks.to_pylist()])


def _blocks(bits: int, runs: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Runs and what belongs to them, packed by group; they come in the groups' order.

    The first ``bits`` bits of a run tell its group.
    """
    groups = runs >> np.uint64(64 - bits) if bits else np.zeros(len(runs), np.uint64)
    used, first = np.unique(groups, return_index=True)
    ranges = list(zip(first, [*first[1:], len(runs)]))
    packed = {k: pa.array([_packed(v[a:b]) for a, b in ranges], pa.binary()) for k, v in {"runs": runs, **columns}.items()}
    return pa.record_batch({"group": pa.array(used.astype(np.int32)), **packed})


def _group(bits: int) -> Column:
    return (F.shiftrightunsigned("run", 64 - bits).cast("int") if bits else F.lit(0)).alias("group")


def _run_counts(texts: DataFrame, order: int, bits: int, below: DataFrame, steps: Steps) -> DataFrame:
    """Runs of ``order`` words that are seen often enough: (run, n, kind), with the kind of a text that has the run.

    ``below`` has the runs that are one word shorter.  A run with a part that
    occurs once occurs once itself, so most of these are not even shuffled.
    """
    often = steps.sent(texts.sparkSession, membership_filter(below.where(F.col("n") >= LEAST_SEEN), "run"))

    def count(batches):
        for (part,) in _parts(batches, "text"):
            owner, runs, places = _runs(part)
            at, shorter = places[order - 1], maybe_in(often.value, runs[order - 2])
            at = at[shorter[at] & shorter[at + 1]]
            values, first, counts = _distinct(runs[order - 1][at])
            kinds = _kinds(owner, runs[0])[at[first]]
            yield _blocks(bits, values, counts=counts.astype(np.uint32), kinds=kinds.astype(np.uint8))

    def merge(table: pa.Table) -> pa.Table:
        values, first, at = np.unique(_column(table["runs"], np.uint64), return_index=True, return_inverse=True)
        counts = np.bincount(at, weights=_column(table["counts"], np.uint32)).astype(np.int64)
        seen = counts >= LEAST_SEEN
        kinds = _column(table["kinds"], np.uint8)[first[seen]].astype(np.int64)
        return pa.table({"run": values[seen].view(np.int64), "n": counts[seen], "kind": kinds})

    blocks = texts.mapInArrow(count, "group int, runs binary, counts binary, kinds binary")
    return blocks.groupBy("group").applyInArrow(merge, "run bigint, n bigint, kind bigint")


def _related(texts: DataFrame, order: int, bits: int, counts: DataFrame, steps: Steps) -> DataFrame:
    """Seen runs with their count, ``context`` (all but the last word) and ``rest`` (all but the first).

    Any text that has a run can tell these.  Those of the kind in ``counts`` do
    so, and others only where the filter can't tell them apart.
    """
    marks = counts.select(F.col("run").bitwiseXOR(F.shiftleft("kind", 60)).alias("mark"))
    wanted = steps.sent(texts.sparkSession, membership_filter(marks, "mark"))

    def find(batches):
        for (part,) in _parts(batches, "text"):
            owner, runs, places = _runs(part)
            at = places[order - 1]
            at = at[maybe_in(wanted.value, runs[order - 1][at] ^ (_kinds(owner, runs[0])[at] << np.uint64(60)))]
            own, first, _ = _distinct(runs[order - 1][at])
            yield _blocks(bits, own, contexts=runs[order - 2][at[first]], rests=runs[order - 2][at[first] + 1])

    def merge(blocks: pa.Table, counts: pa.Table) -> pa.Table:
        if not len(counts):
            return pa.table({c: pa.array([], pa.int64()) for c in ("run", "n", "context", "rest")})
        own, first, _ = _distinct(_column(blocks["runs"], np.uint64))
        at = first[np.searchsorted(own, counts["run"].to_numpy().view(np.uint64))]
        context, rest = (_column(blocks[c], np.int64)[at] for c in ("contexts", "rests"))
        return pa.table({"run": counts["run"], "n": counts["n"], "context": context, "rest": rest})

    blocks = texts.mapInArrow(find, "group int, runs binary, contexts binary, rests binary")
    counts = counts.select(_group(bits), "run", "n")
    return blocks.groupBy("group").cogroup(counts.groupBy("group")).applyInArrow(merge, "run bigint, n bigint, context bigint, rest bigint")


def discounts(numbers: dict[int, int], most: int = MOST_DISCOUNTED) -> dict[int, float]:
    """Katz's factor for each count up to ``most``, given how many runs have each count.

    Where the numbers are too few or uneven to give a factor between 0 and 1,
    the count loses half a token instead.
    """
    found = {}
    last = (most + 1) * numbers.get(most + 1, 0) / max(numbers.get(1, 0), 1)
    for count in range(1, most + 1):
        factor = 0.0
        if numbers.get(count) and last < 1:
            factor = ((count + 1) * numbers.get(count + 1, 0) / (count * numbers[count]) - last) / (1 - last)
        found[count] = factor if 0 < factor < 1 else 1 - 0.5 / count
    return found


@dataclass
class BackoffModel:
    """A fitted model.

    ``values`` has for each run of words its count ``n``, for single words
    ``base`` (log10 of the count and one more), and ``more``, the sum of its other
    terms.  ``tokens`` and ``types`` are the numbers of tokens and distinct ones.
    The first ``bits`` bits of a run tell the group in which it is looked up.
    """

    values: DataFrame
    tokens: int
    types: int
    bits: int

    @property
    def mass(self) -> float:
        """What the counts of all words, one being added to each and to unknown words, sum to."""
        return float(self.tokens + self.types + 1)


def _with_order(
    texts: DataFrame, order: int, bits: int, total: int, below: DataFrame, outer: Steps
) -> tuple[DataFrame, DataFrame]:
    """Probabilities of seen runs, (run, n, p, more), and weights of their contexts, (run, more).

    ``total`` is the number of all runs, repeated ones included.  ``below`` has
    the count ``n`` and the probability ``p`` of those that are one word shorter.
    The results last as long as ``outer``.
    """
    with Steps() as steps:
        with Steps() as first:
            counts = first.kept(_run_counts(texts, order, bits, below, first), "run-counts")
            # What the seen runs leave of the total are runs that occur once.
            once = total - counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
            numbers = counts.where(F.col("n") <= MOST_DISCOUNTED + 1).groupBy("n").count().collect()
            factors = discounts({1: once} | {r["n"]: r["count"] for r in numbers})
            discount = F.coalesce(*(F.when(F.col("n") == k, F.lit(v)) for k, v in factors.items()), F.lit(1.0))

            runs = first.kept(_related(texts, order, bits, counts, first), "related-runs")
            runs = runs.join(below.select(F.col("run").alias("rest"), F.col("p").alias("lower")), "rest")
            runs = steps.kept(runs.select("run", "context", "n", (F.col("n") * discount).alias("share"), "lower"), "runs")
        sums = runs.groupBy("context").agg(F.sum("share").alias("given"), F.sum("lower").alias("known"))
        contexts = sums.join(below.select(F.col("run").alias("context"), F.col("n").alias("total")), "context")
        # A context whose runs are all frequent frees nothing; it still gives half a token to others.
        given = F.least("given", F.col("total") - 0.5)
        weight = F.log10((1 - given / F.col("total")) / (1 - F.col("known")))
        contexts = outer.kept(contexts.select("context", (given / F.col("given") / F.col("total")).alias("scale"), weight.alias("weight")), "contexts")
        p = F.col("share") * F.col("scale")
        seen = runs.join(contexts, "context").select("run", "n", p.alias("p"), (F.log10(p / F.col("lower")) - F.col("weight")).alias("more"))
        return outer.kept(seen, "run-scores"), contexts.select(F.col("context").alias("run"), F.col("weight").alias("more"))


def fit_backoff_model(docs: DataFrame, text_column: str = "text") -> BackoffModel:
    """Count all texts' runs of words and derive the model; A-Z count as a-z, a null text is empty.

    An empty table gives a model that has seen nothing.
    """
    texts = docs.select(F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = (size // _GROUP).bit_length()
    with Steps() as steps:
        counts = steps.kept(_word_counts(texts), "word-counts")
        words = counts.where(F.col("run") != START)
        tokens, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        model = BackoffModel(counts, tokens, types, bits)
        singles = counts.withColumn("p", (F.col("n") + 1) / model.mass)
        starts = counts.where(F.col("run") == START).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        pairs, after_one = _with_order(texts, 2, bits, tokens, singles, steps)
        triples, after_two = _with_order(texts, 3, bits, tokens - starts, pairs, steps)

        base = F.when(F.col("run") != START, F.log10(F.col("n") + 1))
        terms = [counts.select("run", "n", base.alias("base")), pairs.select("run", "n", "more"), triples.select("run", "n", "more"), after_one, after_two]
        terms = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), terms)
        values = terms.groupBy("run").agg(F.max("n").alias("n"), F.max("base").alias("base"), F.coalesce(F.sum("more"), F.lit(0.0)).alias("more"))
        model.values = kept(values, "run-values")
    return model


def _most_frequent(values: DataFrame) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """A count that at most :data:`MOST_SENT` runs reach, and these runs in order with their two values."""
    step = F.floor(F.log2("n") * 8)
    number, least = 0, 0
    for row in values.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        number += row["count"]
        if number > MOST_SENT:
            least = row["step"] + 1
            break
    sent = values.where(step >= least).select("run", F.coalesce("base", F.lit(0.0)).alias("base"), "more").toArrow()
    runs = sent["run"].to_numpy().view(np.uint64)
    order = np.argsort(runs)
    return least, runs[order], sent["base"].to_numpy()[order], sent["more"].to_numpy()[order]


def score_texts(docs: DataFrame, model: BackoffModel, text_column: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to each row, without the text.

    ``score`` is the log10 probability of the text's words and its end,
    ``base_score`` that by single-word counts, ``n_known`` the number of tokens
    that the model has seen.  A null text is an end alone.  Other columns stay,
    but for those with the names of the new ones.
    """
    key = F.xxhash64(F.coalesce(text_column, F.lit("")))
    texts = docs.select(key.alias("text_key"), F.col(text_column).alias("text"))
    least, sent_runs, sent_base, sent_more = _most_frequent(model.values)
    others = model.values.where(F.floor(F.log2("n") * 8) < least)

    def settle(batches):
        known_runs, base, more, wanted = sent.value
        for part, keys in _parts(batches, "text", "text_key"):
            keys, first, _ = _distinct(keys.to_numpy())
            part = part.take(pa.array(first))
            owner, runs, places = _runs(part)
            sums = np.ones((5, len(part)))
            sums[1:] = 0
            sums[1] = np.bincount(owner, minlength=len(part)) - 1
            left = []
            for values, at in zip(runs, places):
                # In order, runs are looked up much faster.
                at = at[np.argsort(values[at])]
                values, whose = values[at], owner[at]
                found = np.minimum(np.searchsorted(known_runs, values), max(len(known_runs) - 1, 0))
                hit = known_runs[found] == values if len(known_runs) else np.zeros(len(values), dtype=bool)
                for total, weights in zip(sums[2:], (base[found[hit]] > 0, base[found[hit]], more[found[hit]])):
                    total += np.bincount(whose[hit], weights=weights, minlength=len(part))
                rest = ~hit & maybe_in(wanted, values)
                left.append((values[rest], keys[whose[rest]]))
            # The sums go with any group, here that of the first text's key.
            group = int(keys[0]) & ((1 << bits) - 1)
            settled = {"group": pa.array([group], pa.int32()), "runs": pa.nulls(1, pa.binary()), "texts": pa.array([keys.tobytes()])}
            yield pa.record_batch({**settled, "sums": pa.array([sums.tobytes()])})
            values, whose = (np.concatenate(x) for x in zip(*left))
            order = np.lexsort((whose, values >> np.uint64(64 - bits))) if bits else np.argsort(whose)
            blocks = _blocks(bits, values[order], texts=whose[order])
            yield pa.record_batch([*blocks.columns, pa.nulls(len(blocks), pa.binary())], names=["group", "runs", "texts", "sums"])

    def look_up(blocks: pa.Table, values: pa.Table) -> pa.Table:
        known_runs = values["run"].to_numpy().view(np.uint64)
        order = np.argsort(known_runs)
        known_runs, base, more = known_runs[order], values["base"].to_numpy()[order], values["more"].to_numpy()[order]
        texts, sums = [np.zeros(0, np.int64)], [np.zeros((5, 0))]
        for runs, whose, settled in zip(*(blocks[c].to_pylist() for c in ("runs", "texts", "sums"))):
            if settled is not None:
                texts.append(np.frombuffer(whose, np.int64))
                sums.append(np.frombuffer(settled).reshape(5, -1))
            elif len(known_runs):
                runs, whose = _unpacked(runs, np.uint64), _unpacked(whose, np.int64)
                found = np.minimum(np.searchsorted(known_runs, runs), len(known_runs) - 1)
                hit = known_runs[found] == runs
                found, (own, at) = found[hit], np.unique(whose[hit], return_inverse=True)
                nothing = np.zeros(len(found))
                parts = (nothing, nothing, base[found] > 0, base[found], more[found])
                texts.append(own)
                sums.append(np.stack([np.bincount(at, weights=part, minlength=len(own)) for part in parts]))
        own, at = np.unique(np.concatenate(texts), return_inverse=True)
        totals = [np.bincount(at, weights=part, minlength=len(own)) for part in np.concatenate(sums, axis=1)]
        return pa.table([own, *totals], names=["text_key", *totals_of])

    # Each slice of texts scores a text once; copies in several slices add up and are divided by their number.
    bits, totals_of = model.bits, ["copies", "tokens", "known", "base", "more"]
    base_score = F.col("base") - F.col("tokens") * F.log10(F.lit(model.mass))
    added = {
        "n_tokens": F.col("tokens").cast("long"),
        "n_known": F.col("known").cast("long"),
        "base_score": base_score,
        "score": base_score + F.col("more"),
    }
    (text_key,) = unused_names(docs, "text_key")
    scores = []
    with Steps() as steps:
        sent = steps.sent(docs.sparkSession, (sent_runs, sent_base, sent_more, membership_filter(others, "run")))
        values = others.select(_group(bits), "run", F.coalesce("base", F.lit(0.0)).alias("base"), "more")
        for k in range(_PASSES):
            some = texts.where(F.pmod("text_key", F.lit(_PASSES)) == k)
            blocks = some.mapInArrow(settle, "group int, runs binary, texts binary, sums binary")
            found = blocks.groupBy("group").cogroup(values.groupBy("group"))
            found = found.applyInArrow(look_up, "text_key bigint, " + ", ".join(f"{c} double" for c in totals_of))
            sums = found.groupBy("text_key").agg(*((F.sum(c) / F.sum("copies")).alias(c) for c in totals_of))
            scores.append(kept(sums.select(F.col("text_key").alias(text_key), *(v.alias(k) for k, v in added.items())), "text-scores"))
    scores = reduce(DataFrame.union, scores)
    others = [c for c in docs.columns if c not in (text_column, *added)]
    return docs.select(*others, key.alias(text_key)).join(scores, text_key).drop(text_key)
