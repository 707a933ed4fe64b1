"""Prepare a document table for training: five stages, each written before the next one reads it.

Run it with ``run(spark, folder)``, where ``folder`` holds ``documents.parquet``
and ``benchmark.parquet``.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe.llm.bin_packing import pack
from eventpipe.llm.decontamination import contaminated
from eventpipe.llm.jaccard_join import near_duplicates
from eventpipe.llm.language_profiles import UNKNOWN, identify_language, learn_profiles
from eventpipe.llm.queries import surrogate_key, table
from eventpipe.llm.scratch import kept, unused_names
from eventpipe.llm.surrogates import replace_personal_data


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, folder: str, wanted: Collection[str] | None = None
) -> DataFrame:
    """Keep the documents in the ``wanted`` languages, or in any, with the language found in ``lang``.

    Null and empty texts and those without a letter have no language and go.
    Where no document has a ``lang`` to learn from, no language can be told:
    every text with a letter stays as it is, and asking for languages is an error.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        if wanted is not None and not docs.isEmpty():
            raise ValueError("no document has a language to learn from")
        return docs.where(F.col("text").rlike(r"\p{L}"))
    language, score = unused_names(docs, "language", "score")
    found = identify_language(docs, profiles, to=(language, score)).where(F.col(language) != UNKNOWN)
    if wanted is not None:
        found = found.where(F.col(language).isin(*wanted))
    return found.select(*(F.col(language).alias(c) if c == "lang" else F.col(c) for c in docs.columns))


def _with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """Write the rows with a key of their own, as ids may be null or repeat; return them and the key's name."""
    (row,) = unused_names(docs, "row")
    return kept(docs.withColumn(row, F.monotonically_increasing_id()), "keyed-rows"), row


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; a null id comes last.

    Texts without a word are in no group and stay, and so do extra columns.
    """
    rows, row = _with_row_keys(docs)
    groups = near_duplicates(rows, row).join(rows.select(row, "doc_id"), row).groupBy("component_id")
    firsts = groups.agg(F.min_by(row, F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias(row))
    return rows.join(firsts, row, "left_semi").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item, exactly or edited; null and empty texts contain none."""
    rows, row = _with_row_keys(docs)
    found = contaminated(rows, table(spark, folder, "benchmark"), row).select(row).distinct()
    return rows.join(found, row, "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets by surrogates, and count the new texts' characters; all rows stay."""
    return replace_personal_data(docs, surrogate_key(spark)).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in training sequences of 2,048 words; an empty or null text takes the place of its end."""
    return pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("personal-data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences' pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), f"stage-{name}")
    return docs
