"""Stages of the corpus pipeline on rows whose ids are null or repeat."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import drop_benchmark_copies, keep_known_languages, keep_one_of_near_duplicates, run


def prose(n: int, seed: int) -> str:
    """Words made up for these tests."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghiklmnoprstu", k=5)) for _ in range(n))


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (prose(60, seed) for seed in range(4))
    rows = [(None, a), (None, b), (1, c), (1, c), (2, c), (3, d), (3, prose(60, 9)), (None, d)]
    found = keep_one_of_near_duplicates(spark, docs(spark, rows), "").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, a), (None, b), (1, c), (3, d), (3, prose(60, 9))], key=str)


def test_benchmark_copies_are_dropped_row_by_row(spark, tmp_path):
    item, clean = prose(40, 20), [prose(90, seed) for seed in (21, 22)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"{clean[0]} {item}"), (None, clean[0]), (5, f"{item} {clean[1]}"), (5, clean[1])]
    found = drop_benchmark_copies(spark, docs(spark, rows), str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, clean[0]), (5, clean[1])], key=str)


def test_the_language_stage_keeps_the_language_that_it_finds(spark):
    # Made-up texts in two made-up languages.
    ab, xy = "abba baab abab", "xyyx yxxy xyxy"
    rows = [(1, ab, "ab"), (2, xy, "xy"), (3, f"{ab} baba", None), (4, xy, "ab"), (5, None, "ab"), (6, "12 !", "xy"), (7, f"{xy} {xy}", "xy")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS score", "2 AS language")
    found = {r.doc_id: r.lang for r in keep_known_languages(spark, texts, "").collect()}
    assert found == {1: "ab", 2: "xy", 3: "ab", 4: "xy", 7: "xy"}
    assert {r.doc_id for r in keep_known_languages(spark, texts, "", wanted=["ab"]).collect()} == {1, 3}
    assert keep_known_languages(spark, texts, "").columns == texts.columns


def test_documents_without_any_language_to_learn_from_stay(spark):
    texts = spark.createDataFrame([(1, "some text", None), (2, "?", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in keep_known_languages(spark, texts, "").collect()] == [1]
    assert keep_known_languages(spark, texts.limit(0), "", wanted=["en"]).collect() == []
    with pytest.raises(ValueError):
        keep_known_languages(spark, texts, "", wanted=["en"])


def test_the_whole_pipeline_packs_what_its_stages_keep(spark, tmp_path):
    # Made-up texts; the address is made up too.
    item, same = prose(40, 30), prose(80, 31)
    rows = [(1, same), (2, f"{same} end"), (3, f"{prose(50, 32)} {item}"), (4, f"{prose(50, 33)} 10.1.2.3"), (5, None), (6, "123")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    frame.selectExpr("*", "'en' AS lang", "'web' AS source", "length(text) AS n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r.doc_id: r.length for r in run(spark, str(tmp_path)).collect()} == {1: 81, 4: 52}
