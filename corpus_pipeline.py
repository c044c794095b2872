"""Preprocess raw documents into packed training sequences.

Quality filtering runs first so that deduplication cannot keep a low-quality copy. Document-level
deduplication precedes span deduplication, which would otherwise reduce near-duplicates to the
fragments that differ. Decontamination runs on the final text, since removing a span creates new
n-grams.

Each stage takes the session, the previous stage's documents, and the corpus directory containing
``labels`` and ``benchmark``. See each operator for how it handles null, empty and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rosterlake.llm.decontamination import drop_contaminated
from rosterlake.llm.jaccard import drop_near_duplicates
from rosterlake.llm.packing import tokenize_and_split, place_pieces
from rosterlake.llm.quality_rules import drop_low_quality
from rosterlake.llm.queries import read_table
from rosterlake.llm.sentence_spans import apply_span_deduplication
from rosterlake.storage import escape_glob, scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or the isolation forest."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans that occur earlier in the corpus and drop documents left empty."""
    return apply_span_deduplication(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, assigning each chunk a position in a 2,048-token sequence."""
    return place_pieces(tokenize_and_split(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table and return the final output.

    Each stage's output is persisted as Parquet under a new directory in shared storage.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(escape_glob(f"{output_dir}/{name}"))
    return docs
