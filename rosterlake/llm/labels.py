"""Label cleaning, the holdout split, and training data sampling for document classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32

from rosterlake.llm.documents import sanitize_utf8, select_keyed_texts
from rosterlake.llm.exchange import sample_rows_by_hash

MAX_TRAINING_ROWS = 20_000


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third evaluation holdout. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def clean_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls and ids with conflicting labels."""
    return (
        labels.select(
            col("doc_id").cast("long"), col(label_column).cast("int").alias("label")
        )
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def sample_training_data(
    documents: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct labelled texts as ``text_hash``, ``text`` and ``label``.

    The sample is deterministic: ids are selected by hash, and each id contributes one text.
    """
    sampled_labels = sample_rows_by_hash(
        clean_labels(labels, label_column), max_rows, "doc_id"
    )
    labelled_texts = sanitize_utf8(documents).join(broadcast(sampled_labels), "doc_id")
    deduplicated_texts = labelled_texts.groupBy("doc_id", "label").agg(
        F.max("text").alias("text")
    )
    sample = select_keyed_texts(deduplicated_texts, col("label")).drop("doc_id")
    return sample.dropDuplicates(["text_hash", "label"])
