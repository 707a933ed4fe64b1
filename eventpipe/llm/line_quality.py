"""Document quality by labelling each line as content or boilerplate.

A linear-chain conditional random field scores each line by its own features
and by the label of the line before; Viterbi decoding finds the best label
sequence.  The share of a document's words that lie in content lines decides
whether it is kept.  Plain counts that fail obvious junk come first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpipe.llm.words import mix, slices, words_of

#: Labelled documents that the field is fitted on at most, and lines taken from each.
FIT_DOCUMENTS, FIT_LINES = 4000, 60
#: Share of a document's words in content lines that keeps it.
CONTENT_SHARE = 0.5
FEATURES = 10


def _flags(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars.encode())] = True
    return table


_SYMBOL, _UPPER, _DIGIT = _flags("#*$%&|<>"), _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _flags("0123456789")
_MARK, _END = _flags("!?;:=_/\\{}[]~^+@"), _flags(".!?\"'")
_CONTINUES = np.zeros(256, dtype=bool)
_CONTINUES[0x80:0xC0] = True


@dataclass
class Measured:
    """Counts of each text, and the features and word number of each of its lines with a word."""

    counts: np.ndarray
    features: np.ndarray
    line_words: np.ndarray
    first_line: np.ndarray


def measure(texts: pa.Array) -> Measured:
    """Measure texts and their lines; a null is an empty text."""
    words = words_of(texts, lower=False)
    data, rows = words.data, len(texts)
    newline = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate([words.bounds[:-1], newline + 1]))
    start = start[start < len(data)]
    end = np.concatenate([start[1:], [len(data)]])[: len(start)]
    first = np.searchsorted(words.start, np.concatenate([start, [len(data)]]))
    n = np.diff(first)
    start, end, first, n = start[n > 0], end[n > 0], first[:-1][n > 0], n[n > 0]
    end = end - (data[end - 1] == 10) if len(end) else end
    text = np.searchsorted(words.bounds, start, side="right") - 1

    def per(marks: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks)])
        return sums[high] - sums[low]

    # A line equal to an earlier one of its text.
    key = mix(words.spans(start, end) + mix(text.astype(np.uint64)))
    again = np.ones(len(key), dtype=bool)
    again[np.unique(key, return_index=True)[1]] = False
    # Words in 8-word windows that the text has twice or more.
    grams, bounds = words.grams(8)
    owner = np.repeat(np.arange(rows), np.diff(bounds))
    _, inverse, times = np.unique(mix(grams + mix(owner.astype(np.uint64))), return_inverse=True, return_counts=True)
    windows = (np.arange(len(grams)) + (words.first[:-1] - bounds[:-1])[owner])[times[inverse] > 1]
    size = len(words.hash) + 1
    repeated = np.cumsum(np.bincount(windows, minlength=size) - np.bincount(windows + 8, minlength=size)[:size])[:-1] > 0

    stutter = np.concatenate([[False], words.hash[1:] == words.hash[:-1]])[: len(words.hash)]
    inside = np.cumsum(np.bincount(words.start, minlength=len(data) + 1) - np.bincount(words.end, minlength=len(data) + 1))[:-1]
    chars = (inside > 0) & ~_CONTINUES[data]
    low, high = words.bounds[:-1], words.bounds[1:]
    symbol = _SYMBOL[data]
    counts = np.stack(
        [
            np.diff(words.first),
            per(chars, low, high),
            per(symbol, low, high),
            np.bincount(text[again], minlength=rows),
            per(repeated, words.first[:-1], words.first[1:]),
        ],
        axis=1,
    )
    length = np.maximum(per(chars, start, end), 1)
    features = np.stack(
        [
            np.ones(len(start)),
            np.minimum(per(symbol, start, end) / n, 1),
            per(_UPPER[data], start, end) / length,
            per(_DIGIT[data], start, end) / length,
            np.minimum(per(_MARK[data], start, end) / n, 1),
            per(repeated, first, first + n) / n,
            again.astype(float),
            per(stutter, first, first + n) / n,
            np.minimum(n, 40) / 40,
            _END[data[words.end[first + n - 1] - 1]].astype(float) if len(n) else np.zeros(0),
        ],
        axis=1,
    )
    return Measured(counts.astype(np.int64), features, n, np.searchsorted(text, np.arange(rows + 1)))


@dataclass
class LineField:
    """Weights of a two-label field: ``line`` scores a line as content, ``step`` a pair of labels in a row."""

    line: np.ndarray
    step: np.ndarray

    def content(self, features: np.ndarray) -> np.ndarray:
        """The best label sequence of one document's lines: True for content."""
        scores = (features @ self.line).tolist()
        (junk_junk, junk_text), (text_junk, text_text) = self.step.tolist()
        junk, text, back = 0.0, 0.0, []
        for i, score in enumerate(scores):
            if i:
                from_junk = (junk + junk_junk >= text + text_junk, junk + junk_text > text + text_text)
                junk, text = max(junk + junk_junk, text + text_junk), max(junk + junk_text, text + text_text)
                back.append(from_junk)
            text += score
        label, labels = text >= junk, []
        for from_junk in reversed(back):
            labels.append(label)
            label = not from_junk[label]
        return np.array([*([label] if scores else []), *reversed(labels)], dtype=bool)


def _marginals(field: LineField, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each line's label and summed ones of label pairs, over padded sequences."""
    rows, length = mask.shape
    own = np.stack([np.zeros((rows, length)), x @ field.line], axis=2)
    forward, backward = np.zeros((rows, length, 2)), np.zeros((rows, length, 2))
    forward[:, 0] = own[:, 0]
    for t in range(1, length):
        step = np.logaddexp.reduce(forward[:, t - 1, :, None] + field.step, axis=1) + own[:, t]
        forward[:, t] = np.where(mask[:, t, None], step, forward[:, t - 1])
    for t in range(length - 2, -1, -1):
        step = np.logaddexp.reduce(field.step + (own[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
        backward[:, t] = np.where(mask[:, t + 1, None], step, 0)
    total = np.logaddexp.reduce(forward[:, -1], axis=1)
    single = np.exp(forward + backward - total[:, None, None])[..., 1] * mask
    pair = forward[:, :-1, :, None] + field.step + (own + backward)[:, 1:, None, :] - total[:, None, None, None]
    return single, (np.exp(pair) * mask[:, 1:, None, None]).sum(axis=(0, 1))


def fit_line_field(lines: list[np.ndarray], good: list[bool], rounds: int = 3, steps: int = 150) -> LineField:
    """Fit a field to documents that are labelled as a whole.

    Lines of good documents are content.  Lines of bad ones start as
    boilerplate; after each round those that the field so far takes for content
    are relabelled, as long as the document keeps a boilerplate line.  Without
    both kinds of documents every line is content.
    """
    kinds = {bool(g) for g, x in zip(good, lines) if len(x)}
    field = LineField(np.zeros(FEATURES), np.zeros((2, 2)))
    if len(kinds) < 2:
        return field
    pairs = [(x[:FIT_LINES], g) for x, g in zip(lines, good) if len(x)]
    length = max(len(x) for x, _ in pairs)
    x, mask, y = np.zeros((len(pairs), length, FEATURES)), np.zeros((len(pairs), length), bool), np.zeros((len(pairs), length))
    for i, (rows, g) in enumerate(pairs):
        x[i, : len(rows)], mask[i, : len(rows)], y[i, : len(rows)] = rows, True, g
    # Both kinds of documents weigh the same, whatever their numbers.
    is_good = np.array([g for _, g in pairs], dtype=bool)
    weight = np.where(is_good, 0.5 / is_good.sum(), 0.5 / (~is_good).sum()) * len(pairs)
    groups = [(np.flatnonzero(is_good), weight[is_good][0]), (np.flatnonzero(~is_good), weight[~is_good][0])]
    for _ in range(rounds):
        speed = [np.zeros(FEATURES), np.zeros((2, 2))]
        size = [np.full(FEATURES, 1e-8), np.full((2, 2), 1e-8)]
        for _ in range(steps):
            slope = [-1e-3 * field.line, -1e-3 * field.step]
            for rows, w in groups:
                single, pair = _marginals(field, x[rows], mask[rows])
                labels = np.stack([1 - y[rows], y[rows]], axis=2) * mask[rows][..., None]
                slope[0] = slope[0] + w * np.einsum("rt,rtf->f", y[rows] * mask[rows] - single, x[rows]) / mask.sum()
                slope[1] = slope[1] + w * (np.einsum("rti,rtj->ij", labels[:, :-1], labels[:, 1:]) - pair) / mask.sum()
            for k, value in enumerate((field.line, field.step)):
                speed[k] = 0.9 * speed[k] + 0.1 * slope[k]
                size[k] = 0.99 * size[k] + 0.01 * slope[k] ** 2
                value += 0.1 * speed[k] / np.sqrt(size[k])
        for i in np.flatnonzero(~is_good):
            content = field.content(x[i][mask[i]])
            y[i, : len(content)] = content if not content.all() else 0
    return field


def learn_line_field(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS) -> LineField:
    """Fit a field on at most ``most`` documents that ``labels`` (doc_id, quality 0 or 1) covers.

    They are taken by a hash of their id, so a rerun takes the same ones.
    """
    sample = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", F.col("quality").alias("_quality"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "_quality").limit(most)

    def lines(batches):
        for batch in batches:
            for start, stop in slices(batch.column("text")):
                found = measure(batch.column("text").slice(start, stop - start))
                cut = [found.features[a:b][:FIT_LINES] for a, b in zip(found.first_line, found.first_line[1:])]
                good = batch.column("_quality").slice(start, stop - start)
                yield pa.record_batch({"good": good.cast(pa.int32()), "lines": pa.array([x.tobytes() for x in cut], pa.binary())})

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "_quality")
    found = rows.mapInArrow(lines, "good int, lines binary").toPandas().sort_values(["good", "lines"])
    return fit_line_field(
        [np.frombuffer(x, dtype=float).reshape(-1, FEATURES) for x in found["lines"]], [bool(g) for g in found["good"]]
    )


def line_quality(docs: DataFrame, field: LineField, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count words and repeats of each document and decide whether it is kept.

    Returns one row per input row: the id, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 20
    words, or over 30 % of them in repeated 8-word windows), ``kept`` and
    ``content_share``.  A null or empty text has no words and so fails.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    model = docs.sparkSession.sparkContext.broadcast(field)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches):
        for batch in batches:
            for start, stop in slices(batch.column("text")):
                found = measure(batch.column("text").slice(start, stop - start))
                share = np.zeros(stop - start)
                for i, (a, b) in enumerate(zip(found.first_line, found.first_line[1:])):
                    if a < b:
                        share[i] = found.line_words[a:b] @ model.value.content(found.features[a:b]) / found.counts[i, 0]
                words, repeats = found.counts[:, 0], found.counts[:, 4]
                failed = (words < 20) | (100 * repeats > 30 * words)
                yield pa.record_batch(
                    [batch.column("id").slice(start, stop - start), *map(pa.array, found.counts.T.copy())]
                    + [pa.array(failed), pa.array(~failed & (share >= CONTENT_SHARE)), pa.array(share)],
                    names=["id", *names, "base_failed", "kept", "content_share"],
                )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {kind}, {', '.join(f'{n} bigint' for n in names)}, base_failed boolean, kept boolean, content_share double"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)
