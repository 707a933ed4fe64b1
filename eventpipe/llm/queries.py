"""Named corpus queries: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventpipe.llm.backoff_model import fit_backoff_model, score_texts
from eventpipe.llm.bin_packing import pack, plain_words
from eventpipe.llm.byte_pairs import decode_tokens, encode_texts, read_ranks
from eventpipe.llm.decontamination import contaminated
from eventpipe.llm.jaccard_join import near_duplicates
from eventpipe.llm.language_profiles import identify_language, learn_profiles
from eventpipe.llm.line_quality import learn_line_field, line_quality
from eventpipe.llm.main_text import extract_main_text
from eventpipe.llm.manifest import fold, proof_digest, prove_rows, row_digest
from eventpipe.llm.phrases import collocations
from eventpipe.llm.scratch import kept
from eventpipe.llm.sharding import assign_shards
from eventpipe.llm.surrogates import replace_personal_data
from eventpipe.session import configure

#: The session setting with the secret key of surrogates.
SURROGATE_KEY = "eventpipe.surrogates.key"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the corpus by name (``documents``, ``pages``, ``benchmark``, ``labels``)."""
    return configure(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components over every document: (doc_id, n_shingles, component_id)."""
    return near_duplicates(table(spark, folder, "documents"))


def held_out(column: str, folds: int) -> Column:
    """True for the rows that models leave aside: the id's CRC-32 leaves 2 when divided by ``folds``."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds == 2, F.lit(False))


def language_query(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four: (doc_id, held_out, lang_pred, score)."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", held_out("doc_id", 4).alias("held_out"))
    profiles = learn_profiles(docs.where("NOT held_out"))
    return identify_language(docs.drop("lang"), profiles).drop("text")


def line_quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, repeats and the keep decision for every document."""
    docs = table(spark, folder, "documents")
    return line_quality(docs, learn_line_field(docs, table(spark, folder, "labels")))


def contamination_query(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, exactly or edited: (doc_id, item_id, score, at)."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def main_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page: (page_id, url, text, n_chars)."""
    pages = extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def sharding_query(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document out of 64: (doc_id, shard)."""
    shards = [f"shard-{i:02d}" for i in range(64)]
    return assign_shards(table(spark, folder, "documents").select("doc_id"), shards)


def packing_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 words: (doc_id, piece, start, length, bin).

    Near duplicates never share a sequence.
    """
    docs = table(spark, folder, "documents").withColumn("copy", F.xxhash64(plain_words("text")))
    clusters = near_duplicates(docs.select("copy", F.lower("text").alias("text")), "copy")
    clusters = kept(clusters.select("copy", F.col("component_id").alias("cluster")).distinct(), "clusters")
    return pack(docs.join(clusters, "copy"), cluster_column="cluster")


def surrogates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced: (doc_id, text, n_replaced)."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return replace_personal_data(docs, surrogate_key(spark), count="n_replaced")


def surrogate_key(spark: SparkSession) -> str:
    """The secret that picks surrogates, from the session setting ``eventpipe.surrogates.key``.

    A session without one gets a random key of its own: nobody can compute its
    surrogates again, and other sessions choose different ones.
    """
    if not spark.conf.get(SURROGATE_KEY, ""):
        spark.conf.set(SURROGATE_KEY, secrets.token_hex(32))
    return spark.conf.get(SURROGATE_KEY)


def language_model_query(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by a model of six of seven of them, beside that by single words."""
    docs = table(spark, folder, "documents").select("doc_id", "text", held_out("doc_id", 7).alias("held_out"))
    model = fit_backoff_model(docs.where("NOT held_out"))
    scores = score_texts(docs, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def manifest_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in a Merkle tree over the table, checked on rows of which every seventh was changed.

    ``verified`` tells whether the row, as it is after the change of ``n_chars``, still leads to ``root``.
    """
    docs = table(spark, folder, "documents")

    def leaf(n_chars: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    is_changed = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0) & F.col("n_chars").isNotNull()
    rows = docs.select(
        "doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), F.when(is_changed, leaf(F.col("n_chars") + 1)).alias("changed")
    )
    proven = prove_rows(rows, "lang", "doc_id")
    folded = fold(F.coalesce("changed", "leaf"), F.col("proof"))
    proven = proven.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root")
    )
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))


def tokens_query(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = read_ranks()
    docs = encode_texts(table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return decode_tokens(docs, ranks).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def phrases_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language: (lang, rank, phrase, a, l, r, n, score)."""
    return collocations(table(spark, folder, "documents").select("lang", "text"))
