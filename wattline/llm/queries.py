"""The operators applied to whole tables of a data folder.

Every function takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet table
per name.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import alignment, bpe, classifier, embeddings, licenses, lm, minhash, mixing, pii, quality_rules, secrets, shared_lines
from wattline.llm.common import fold, listed, stored

TOKENIZER = "byte_bpe_50k.json"
OTHER_TOKENIZER = "piece_bpe_32k.model"
GOOD = 0.3  # documents with a lower quality score are rejected


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count(spans: Column, rank: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per known format, a digest and all spans."""
    found = secrets.scan(table(spark, data_dir, "documents"))
    s = F.col("secrets")
    known = F.filter(s, lambda x: x["rank"] < 3)
    return found.select(
        "doc_id", count(s, 0).alias("n_assign"), count(s, 1).alias("n_access"), count(s, 2).alias("n_hex"),
        F.sha2(listed(known, secrets.KINDS), 256).alias("base_sha256"), listed(s, secrets.KINDS).alias("spans"))


def line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the verdict of line-first cleaning for every document."""
    return quality_rules.clean(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return bpe.encoded(table(spark, data_dir, "documents"), tokenizer_path(), ids=False)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's target."""
    rows = mixing.measured(table(spark, data_dir, "documents"))
    sizes = stored(rows.select(F.col("row.doc_id").alias("doc_id"), "source", "size", "preference", "tie", "draw"), "mix-sizes")
    return mixing.with_copies(sizes, mixing.plan(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and whether it stays."""
    return minhash.near_duplicates(table(spark, data_dir, "documents")).select("doc_id", "component_id", "kept")


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> classifier.Model:
    """The classifier trained on the quality labels outside fold 0 of five."""
    labels = table(spark, data_dir, "labels").filter(fold(F.col("doc_id"), 5) != 0)
    return classifier.train(docs, labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, with the fold kept out of training marked."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = classifier.scored(docs, quality_model(spark, docs, data_dir))
    return found.select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and verdict of every embedding."""
    return embeddings.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and model log probability of every text, learnt outside fold 0 of ten."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 10) == 0
    found = lm.score(docs, docs.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per checked kind, a digest, all spans."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    s = F.col("spans")
    return pii.scan(docs, pii.train(docs)).select(
        "doc_id", *[count(s, k).alias(f"n_{name}") for k, name in enumerate(pii.KINDS[:4])],
        F.sha2(listed(F.filter(s, lambda x: x["rank"] < 4), pii.KINDS), 256).alias("base_sha256"), listed(s, pii.KINDS).alias("spans"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document and the families they belong to."""
    return licenses.scan(table(spark, data_dir, "documents")).select(
        "doc_id", F.size("notices").cast("long").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct("notices.family")), ",").alias("families"), "notices")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document loses to others that share them, and a digest of the rest."""
    found = shared_lines.without_shared_lines(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two published vocabularies line up on every document."""
    found = alignment.aligned(table(spark, data_dir, "documents"), tokenizer_path(), tokenizer_path(OTHER_TOKENIZER))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
