"""Quality filtering using heuristic text statistics and an isolation forest.

Two fixed rules reject texts that are too short or too repetitive. The remaining texts need no
hand-tuned thresholds: the forest scores how anomalous each text's statistics are within the corpus,
and the rejection threshold is calibrated on the labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, floor, lit

from rosterlake.llm.arrays import (
    SequenceHasher,
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    segment_sums,
    occurrence_counts,
)
from rosterlake.llm.documents import (
    BATCH_BYTES,
    DOCUMENT_KEY,
    Columns,
    select_keyed_rows,
    select_keyed_texts,
    map_text_batches,
    iter_text_batches,
)
from rosterlake.llm.exchange import sample_rows_by_hash
from rosterlake.llm.isolation_forest import N_TREES, SAMPLES_PER_TREE, IsolationForest
from rosterlake.llm.labels import clean_labels
from rosterlake.llm.text import NON_SPACE, Segments, TextBatch, build_byte_class_table
from rosterlake.operators.joins import broadcast_if_small
from rosterlake.storage import materialize

REPEAT_WINDOW = 3
# Thresholds are multiples of 1 / SCORE_STEPS. The default applies if either class has no labels.
SCORE_STEPS = 1000
DEFAULT_THRESHOLD = 0.7

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
N_RATIOS = 5

# Each class matches the leading UTF-8 byte of its characters.
WORD_CHARACTER = build_byte_class_table(rb"[^\s\x80-\xbf]")
SYMBOL = build_byte_class_table(rb"[#*$%&|<>]")
LETTER = build_byte_class_table(rb"[A-Za-z\xc0-\xff]")
CAPITAL = build_byte_class_table(rb"[A-Z]")
# Matches the last byte of nearly every word in ordinary prose.
PROSE_ENDING = build_byte_class_table(rb"[A-Za-z\x80-\xff.,]")


@dataclass(frozen=True)
class BaseRules:
    """Fixed limits: minimum word count and maximum percentage of words in repeated n-grams."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self, counts: Columns) -> np.ndarray:
        n_words = counts["n_words"]
        n_repeat = counts["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeat > self.max_repeat_percent * n_words
        )


def evaluate_quality(
    documents_df: DataFrame, labels_df: DataFrame, rules: BaseRules = BaseRules()
) -> DataFrame:
    """Compute each row's quality statistics and whether it passes the filter.

    ``labels_df`` has the columns ``doc_id`` and ``quality`` (0 or 1). Words are delimited by ASCII
    whitespace. Returns ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in trigrams that occur more than once in the text;
    - ``base_failed``: the text fails ``rules``, as null or empty texts do (all counts zero);
    - ``kept``: not ``base_failed``, and ``anomaly`` (0 to 1) is below ``threshold``.
    """
    metrics_df = materialize(_compute_text_metrics(documents_df, rules))
    forest, threshold = _fit(metrics_df, labels_df)
    passes_filter = ~col("base_failed") & (col("anomaly") < threshold)
    return _with_anomaly_score(metrics_df, forest).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        passes_filter.alias("kept"),
        "anomaly",
        lit(threshold).alias("threshold"),
    )


def drop_low_quality(
    documents_df: DataFrame, labels_df: DataFrame, rules: BaseRules = BaseRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all input columns.

    Text metrics are recomputed, which is cheaper than shuffling the texts to join the results.
    """
    forest, threshold = _fit(
        materialize(_compute_text_metrics(documents_df, rules)), labels_df
    )

    @arrow_udf("boolean")
    def passes_filter(texts: pa.Array) -> pa.Array:
        masks = [np.zeros(0, bool)]
        for batch in iter_text_batches([pa.record_batch({"text": texts})], BATCH_BYTES):
            counts, ratios = compute_rule_statistics(batch["text"])
            masks.append(~rules.failed(counts) & (forest.anomaly(ratios) < threshold))
        return pa.array(np.concatenate(masks))

    return select_keyed_rows(documents_df).filter(passes_filter("text")).select("row.*")


def compute_rule_statistics(column: pa.Array) -> tuple[Columns, np.ndarray]:
    """Compute each text's ``COUNT_COLUMNS`` and its ``N_RATIOS`` ratio features in [0, 1]."""
    texts = TextBatch(column)
    words = texts.runs(NON_SPACE)
    lines = texts.lines(words)
    is_duplicate_line = np.ones(len(lines.starts), bool)
    is_duplicate_line[
        np.unique(lines.hashes() + lines.owners(), return_index=True)[1]
    ] = False
    counts = {
        "n_words": words.counts,
        "word_chars": texts.count(WORD_CHARACTER),
        "n_symbols": texts.count(SYMBOL),
        "n_dup_lines": segment_sums(is_duplicate_line, lines.bounds),
        "n_repeat_words": segment_sums(_in_repeated_window(words), words.bounds),
    }
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    ratios = [
        words.counts / n_chars,
        np.minimum(counts["n_symbols"] / n_words, 1),
        texts.count(LETTER) / n_chars,
        texts.count(CAPITAL) / n_chars,
        segment_sums(_ends_like_prose(words), words.bounds) / n_words,
    ]
    return counts, np.column_stack(ratios)


def _ends_like_prose(words: Segments) -> np.ndarray:
    return np.frombuffer(PROSE_ENDING, bool)[words.texts.bytes[words.ends - 1]]


def _in_repeated_window(words: Segments) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_hashes = SequenceHasher(words.hashes()).of(starts, starts + REPEAT_WINDOW)
    repeated_starts = starts[
        occurrence_counts(ngram_hashes + words.owners()[starts]) > 1
    ]
    in_repeated_ngram = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeated_ngram[repeated_starts + offset] = True
    return in_repeated_ngram


def _compute_text_metrics(documents_df: DataFrame, rules: BaseRules) -> DataFrame:
    def compute_batch_metrics(batch: pa.RecordBatch) -> Columns:
        counts, ratios = compute_rule_statistics(batch["text"])
        return {
            **{name: batch[name] for name in DOCUMENT_KEY},
            **counts,
            "base_failed": rules.failed(counts),
            "ratios": to_binary_array(ratios, np.arange(batch.num_rows + 1)),
        }

    long_fields = ", ".join(f"{name} long" for name in (*DOCUMENT_KEY, *COUNT_COLUMNS))
    schema = f"{long_fields}, base_failed boolean, ratios binary"
    return map_text_batches(
        select_keyed_texts(documents_df), compute_batch_metrics, schema
    )


def _decode_ratios(ratios: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return from_binary_array(ratios, np.float64).reshape(-1, N_RATIOS)


def _with_anomaly_score(metrics_df: DataFrame, forest: IsolationForest) -> DataFrame:
    @arrow_udf("double")
    def score_anomalies(ratios: pa.Array) -> pa.Array:
        return pa.array(forest.anomaly(_decode_ratios(ratios)))

    return metrics_df.withColumn("anomaly", score_anomalies("ratios"))


def _fit(metrics_df: DataFrame, labels_df: DataFrame) -> tuple[IsolationForest, float]:
    """Fit an isolation forest and an anomaly threshold on the rows that pass the base rules.

    Training points are sampled uniformly from deduplicated texts so that heavily duplicated texts
    are not learned as normal. The threshold is calibrated on all labelled rows, without sampling.
    """
    passed_df = metrics_df.filter("NOT base_failed")
    distinct_df = materialize(passed_df.select("text_hash", "ratios").distinct())
    sample = sample_rows_by_hash(
        distinct_df, N_TREES * SAMPLES_PER_TREE, "text_hash"
    ).toArrow()
    forest = IsolationForest(_decode_ratios(sample["ratios"]))

    valid_labels_df = broadcast_if_small(
        materialize(clean_labels(labels_df, "quality"))
    )
    score_bin = floor(col("anomaly") * SCORE_STEPS)
    counts_df = (
        _with_anomaly_score(passed_df.join(valid_labels_df, "doc_id"), forest)
        .groupBy("label", score_bin)
        .count()
    )
    histogram = np.zeros((2, SCORE_STEPS + 1), np.int64)
    for label, score_bin, count in counts_df.collect():
        histogram[label, score_bin] = count
    return forest, calibrate_threshold(*histogram)


def calibrate_threshold(bad_counts: np.ndarray, good_counts: np.ndarray) -> float:
    """Return the median of the error-minimizing thresholds, given per-class score histograms."""
    if not (bad_counts.any() and good_counts.any()):
        return DEFAULT_THRESHOLD
    errors = lengths_to_offsets(bad_counts) - lengths_to_offsets(good_counts)
    best_bins = np.flatnonzero(errors == errors.min())
    return int(best_bins[len(best_bins) // 2]) / SCORE_STEPS
