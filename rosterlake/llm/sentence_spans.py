"""Passage-level deduplication using sliding windows of sentences (spans).

Spans start and end at every sentence boundary and use the fewest sentences needed to be
distinctive. Span hashes are grouped in one shuffle, and sentences covered by any occurrence after
the first are removed. Spans fully cover a distinctive passage, so a duplicate is removed entirely.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, size, when

from rosterlake.llm.arrays import SequenceHasher, concat_ranges, run_start_mask
from rosterlake.llm.documents import (
    DOCUMENT_KEY,
    Columns,
    total_span_length,
    join_findings,
    select_keyed_rows,
    select_keyed_texts,
    map_text_batches,
    merge_ranges,
    spans_or_empty,
)
from rosterlake.llm.text import NON_SPACE, Segments, TextBatch

BATCH_BYTES = 4 << 20
# Split run-on sentences before words whose hash is divisible by this or equals the previous word's.
CLAUSE_WORDS = 8


@dataclass(frozen=True)
class SpanRule:
    """Defines a span as the shortest run of at least ``sentences`` sentences and ``min_words`` words.

    The word minimum preserves short stock phrases and coincidental matches. Fewer sentences suffice
    once they reach ``enough_words``. Sentences longer than ``run_on_words`` are split by
    content-defined chunking, so duplicate passages without punctuation are also detected.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    run_on_words: int = 40

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "spans need a sentence, and 1 <= min_words <= enough_words"
            )


def remove_repeated_spans(
    documents: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_removed_bytes`` and ``removed`` ranges.

    Sentences end at ``.``, ``!``, ``?`` or a newline and are removed with their trailing whitespace.
    Spans are compared by their words, ignoring spacing and ASCII case. The earliest occurrence in
    the first document is kept, so repeats within a document are also removed. Duplicate rows of a
    document do not count against each other. Ranges are UTF-8 byte offsets. Null text stays null.
    """
    return _with_deduplicated_text(select_keyed_texts(documents), rule).select(
        "doc_id",
        "text",
        total_span_length(col("removed")).alias("n_removed_bytes"),
        "removed",
    )


def apply_span_deduplication(
    documents: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeated_spans``, preserving all other columns.

    Documents that lose all their words are dropped; those that had none to begin with are kept.
    """
    return (
        _with_deduplicated_text(select_keyed_rows(documents), rule)
        .filter((size("removed") == 0) | col("text").rlike(r"\S"))
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def _with_deduplicated_text(keyed_rows: DataFrame, rule: SpanRule) -> DataFrame:
    """Remove duplicate spans from ``text`` and record their byte ranges in ``removed``."""
    duplicate_ranges = merge_ranges(
        _find_duplicate_spans(keyed_rows.select(*DOCUMENT_KEY, "text"), rule)
    )
    remaining_text_sql = """array_join(zip_with(
        concat(array(0L), spans.end),
        concat(spans.start, array(bigint(length(utf8)))),
        (first, last) -> string(substring(utf8, int(first) + 1, int(last - first)))), '')"""
    return (
        join_findings(keyed_rows, duplicate_ranges)
        .withColumn("utf8", col("text").cast("binary"))
        .withColumns(
            {
                "text": coalesce(expr(remaining_text_sql), "text"),
                "removed": spans_or_empty(),
            }
        )
    )


def _find_duplicate_spans(texts: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the byte ranges of every occurrence of a span except the first.

    Duplicates already found within a batch (``beaten``) need no comparison and are salted by
    position to avoid skew. However frequent a span is, only one occurrence per batch is unsalted.
    """
    schema = (
        "doc_id long, text_hash long, span long, start long, end long, beaten boolean"
    )
    spans = map_text_batches(
        texts, lambda batch: _extract_batch_spans(batch, rule), schema, BATCH_BYTES
    )
    span_window = Window.partitionBy(
        "span", when(col("beaten"), F.hash(*DOCUMENT_KEY, "start"))
    )
    rank = F.rank().over(
        span_window.orderBy(asc_nulls_last("doc_id"), "text_hash", "start")
    )
    return spans.withColumn("rank", rank).filter("beaten OR rank > 1")


def _extract_batch_spans(batch: pa.RecordBatch, rule: SpanRule) -> Columns:
    """Deduplicate a batch by document key and extract its spans."""
    batch = batch.sort_by([(name, "ascending") for name in DOCUMENT_KEY])
    key_columns = (
        pc.is_null(batch["doc_id"]),
        batch["doc_id"].fill_null(0),
        batch["text_hash"],
    )
    batch = batch.filter(run_start_mask(*map(np.asarray, key_columns)))
    texts = TextBatch(batch["text"], lower=True)
    words = texts.runs(NON_SPACE)
    word_hashes = words.hashes()

    boundaries = np.append(
        _find_sentence_starts(words, word_hashes, rule), len(word_hashes)
    )
    starts, ends = _find_minimal_spans(boundaries, rule)
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    in_same_text = ends <= words.bounds[text_indices + 1]
    starts, ends, text_indices = (
        starts[in_same_text],
        ends[in_same_text],
        text_indices[in_same_text],
    )

    span_hashes = SequenceHasher(word_hashes).of(starts, ends)
    is_duplicate = np.ones(len(span_hashes), bool)
    is_duplicate[np.unique(span_hashes, return_index=True)[1]] = False
    next_word_starts = np.append(words.starts, len(texts.data))[ends]
    return {
        **{name: batch[name].take(text_indices) for name in DOCUMENT_KEY},
        "span": span_hashes,
        "start": words.starts[starts] - texts.bounds[text_indices],
        "end": np.minimum(next_word_starts, texts.bounds[text_indices + 1] - 1)
        - texts.bounds[text_indices],
        "beaten": is_duplicate,
    }


def _find_minimal_spans(
    boundaries: np.ndarray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted word ranges for the spans starting and ending at each sentence boundary.

    Most boundaries already end a span that starts at an earlier one. The rest are covered by
    extending the last span that ends before them.
    """
    starts = np.arange(len(boundaries) - 1)
    min_ends = np.searchsorted(boundaries, boundaries[:-1] + rule.min_words)
    max_ends = np.searchsorted(boundaries, boundaries[:-1] + rule.enough_words)
    ends = np.clip(starts + rule.sentences, min_ends, max_ends)
    n_ends = np.maximum(np.diff(ends, append=len(boundaries)), ends < len(boundaries))
    return (
        boundaries[np.repeat(starts, n_ends)],
        boundaries[concat_ranges(ends, n_ends)],
    )


def _find_sentence_starts(
    words: Segments, word_hashes: np.ndarray, rule: SpanRule
) -> np.ndarray:
    is_sentence_start = words.texts.sentence_openers(words)
    lengths = np.diff(np.flatnonzero(is_sentence_start), append=len(is_sentence_start))
    is_run_on = np.repeat(lengths > rule.run_on_words, lengths)
    is_clause_start = (word_hashes % CLAUSE_WORDS == 0) | ~run_start_mask(word_hashes)
    return np.flatnonzero(is_sentence_start | (is_run_on & is_clause_start))
