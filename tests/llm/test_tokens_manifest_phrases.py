"""Token ids, the table manifest and phrases against plain Python, on small odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from eventpipe.llm import manifest
from eventpipe.llm.byte_pairs import SPLIT_PATTERN, Encoder, decode_tokens, encode_texts, read_ranks
from eventpipe.llm.manifest import fold, proof_digest, prove_rows, row_digest
from eventpipe.llm.phrases import Summary, collocations

# All texts here are made up for these tests.
_draw = random.Random(3)
TEXTS = [
    None,
    "",
    " ",
    "word",
    "It's   <|endoftext|> 12,345\n\n\tNaïve 漢字 😀́ done  ",
    "a" * 3000,
    "abab" * 500 + " " * 40,
    *("".join(_draw.choices("ab \n\tA1'éß漢😀.,s", k=_draw.randint(1, 200))) for _ in range(150)),
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


def test_token_ids_equal_those_of_tiktoken(spark, ranks):
    plain = tiktoken.Encoding("same", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    found = decode_tokens(encode_texts(docs, ranks), ranks).collect()
    assert len(found) == len(rows)
    for row in found:
        assert np.frombuffer(row["tokens"], "<u4").tolist() == plain.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()


def test_pieces_that_are_forgotten_are_encoded_again(ranks, monkeypatch):
    monkeypatch.setattr("eventpipe.llm.byte_pairs.MOST_KNOWN", 3)
    encoder = Encoder(ranks)
    texts = pa.array(TEXTS[:20])
    assert encoder.encode(texts) == encoder.encode(texts)


def test_pairs_looked_up_in_portions_give_the_same_tokens(ranks, monkeypatch):
    texts = pa.array(TEXTS)
    whole = Encoder(ranks).encode(texts)
    monkeypatch.setattr("eventpipe.llm.byte_pairs._PAIRS", 7)
    assert Encoder(ranks).encode(texts) == whole


def test_long_texts_come_in_batches_of_a_few_megabytes(spark):
    docs = spark.range(60, numPartitions=1).select(F.repeat(F.lit("word "), 100_000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": pa.array([batch.nbytes], pa.int64())})

    found = [row["size"] for row in docs.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 30_000_000 and max(found) < 10_000_000


def test_no_documents_have_no_tokens(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_tokens(encode_texts(docs, ranks), ranks).collect() == []


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str | None, bool]]]]:
    """The root over some digests, and each one's siblings with whether they come first."""
    nodes, at, paths = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            sibling = at[i] ^ 1
            path.append((nodes[sibling] if sibling < len(nodes) else None, sibling < at[i]))
            at[i] //= 2
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("digits", [1, 3])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, digits):
    # With one digit a block holds 16 rows, so the larger groups need three passes.
    monkeypatch.setattr(manifest, "DIGITS", digits)
    sizes = {None: 1, "": 2, "de": 17, "en": 300, "é": 16}
    rows = [(i if i % 50 else None, lang, "same") for lang, size in sizes.items() for i in range(size)]
    rows += [(7, "en", "same")] * 3
    table = spark.createDataFrame(rows, "id long, lang string, root string")
    table = table.withColumn("leaf", row_digest(F.col("id"), F.col("lang"))).withColumn("rank", F.lit(1))
    found = prove_rows(table, "lang", "id")
    found = found.select("id", "lang", "rank", "leaf", "subroot", "root", fold(F.col("leaf"), F.col("proof")), proof_digest(F.col("proof")))

    groups = defaultdict(list)
    for i, lang, _ in rows:
        leaf = sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, lang)))
        groups[lang].append((i is not None, i or 0, leaf, i))
    trees = [(lang, sorted(groups[lang]), *tree([row[2] for row in sorted(groups[lang])])) for lang in sizes]
    root, above = tree([subroot for _, _, subroot, _ in trees])
    want = [
        (row[3], lang, 1, row[2], subroot, root, root, sha(*(sibling or "" for sibling, _ in path + up)))
        for (lang, group, subroot, paths), up in zip(trees, above)
        for row, path in zip(group, paths)
    ]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def test_a_changed_row_fails_its_proof_and_no_rows_have_no_root(spark):
    rows = spark.range(5).select("id", F.lit("x").alias("lang"), row_digest(F.col("id")).alias("leaf"))
    proven = prove_rows(rows, "lang", "id")
    changed = fold(row_digest(F.col("id") + 1), F.col("proof"))
    assert proven.where(changed == F.col("root")).count() == 0
    assert prove_rows(rows.limit(0), "lang", "id").collect() == []


def plain_collocations(rows, least: int, most: int) -> list[tuple]:
    times, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            times[lang].update(tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    found = []
    for lang, count in times.items():
        frequent = {phrase: a for phrase, a in count.items() if a >= least and len(phrase) > 1}
        scored = []
        for phrase, a in frequent.items():
            around = [p for p in frequent if len(p) > len(phrase) and frequent[p] >= a]
            if any(p[i : i + len(phrase)] == phrase for p in around for i in range(len(p))):
                continue
            cuts = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, (left, right) = min((1000 * a * totals[lang] // (x * y), k, (x, y)) for k, (x, y) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return found


@pytest.mark.parametrize("most", [2000, 3])
def test_phrases_equal_a_plain_count(spark, most):
    draw = random.Random(8)
    words = ["New", "york", "É", "is", "a", "BIG", "city,", "x\ty", "the. end", "a  b", "\n"]
    rows = [(draw.choice(["en", "de", None]), " ".join(draw.choices(words, k=draw.randint(0, 40)))) for _ in range(120)]
    rows += [("en", None), ("en", ""), ("fr", "rare words"), *[("en", "once upon a time")] * 6]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit(1))
    found = [tuple(row) for row in collocations(docs.repartition(5), 5, most).collect()]
    assert sorted(found) == sorted(plain_collocations(rows, 5, most))
    assert ("en", "once upon a time") in {(row[0], row[2]) for row in found} or most == 3
    assert collocations(docs.limit(0)).collect() == []


def test_a_full_summary_keeps_every_frequent_key():
    draw = np.random.default_rng(1)
    keys = np.concatenate([np.repeat(np.arange(5), 100), draw.integers(10, 5000, 4500)]).astype(np.uint64)
    draw.shuffle(keys)
    summary = Summary(len(keys) // 100 + 1)
    for part in np.array_split(keys, 40):
        summary.merge(*np.unique(part, return_counts=True))
    assert summary.missed > 0 and len(summary.keys) <= summary.capacity
    assert set(range(5)) <= set(summary.frequent(100).tolist())
