"""Corpus-level queries that run each operator with its production settings.

A corpus is a directory containing the ``documents``, ``labels``, ``benchmark`` and ``pages``
tables, each stored as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from rosterlake.llm.decontamination import find_contamination
from rosterlake.llm.jaccard import find_near_duplicate_groups
from rosterlake.llm.labels import is_held_out
from rosterlake.llm.packing import build_packing_manifest
from rosterlake.llm.pseudo_likelihood import fit_masked_model
from rosterlake.llm.quality_classifier import fit_quality_classifier
from rosterlake.llm.quality_rules import evaluate_quality
from rosterlake.llm.sentence_spans import remove_repeated_spans
from rosterlake.llm.style_tree import extract_main_text
from rosterlake.llm.token_counts import (
    longest_prefix,
    prefix_token_counts,
    total_tokens,
)
from rosterlake.llm.toxicity import fit_toxicity
from rosterlake.storage import escape_glob

TOKEN_LIMIT = 1024


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{corpus_dir}/{name}.parquet"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    groups = find_near_duplicate_groups(read_table(spark, sf_dir, "documents"), 4, 0.85)
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality rule statistics and whether it passes the filter."""
    documents, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return evaluate_quality(documents, labels)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 2,048 tokens."""
    return build_packing_manifest(read_table(spark, sf_dir, "documents"))


def token_budgets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes, tokens, and characters that fit within ``TOKEN_LIMIT``."""
    return prefix_token_counts(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        total_tokens().alias("n_tokens"),
        (total_tokens() > TOKEN_LIMIT).alias("over_limit"),
        longest_prefix(TOKEN_LIMIT).alias("n_chars_within_limit"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score document toxicity and flag offending sentences. Training excludes held-out labels."""
    documents = read_table(spark, sf_dir, "documents")
    scores = fit_toxicity(documents, _read_training_labels(spark, sf_dir)).score(
        documents
    )
    return _predict_from_scores(scores, 0.7, "offending")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    documents, items = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(documents, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a model trained on the same corpus."""
    documents = read_table(spark, sf_dir, "documents")
    return fit_masked_model(documents).score(documents)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of good quality. Training excludes held-out labels."""
    documents = read_table(spark, sf_dir, "documents")
    scores = fit_quality_classifier(
        documents, _read_training_labels(spark, sf_dir)
    ).score(documents)
    return _predict_from_scores(scores, 0.5)


def deduplicated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document."""
    return remove_repeated_spans(read_table(spark, sf_dir, "documents"))


QUERIES = (
    near_duplicate_groups,
    quality_verdicts,
    packed_pieces,
    token_budgets,
    toxicity_scores,
    benchmark_overlap,
    language_model_scores,
    page_texts,
    quality_scores,
    deduplicated_texts,
)


def _read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "labels").filter(~is_held_out())


def _predict_from_scores(
    scores: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )
