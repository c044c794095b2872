"""Detect benchmark contamination in training documents using winnowing.

For each window of words, both sides keep only the k-gram with the smallest hash. Identical windows
select the same k-gram, so joining on these fingerprints finds every shared window. Each match is
then extended word by word in both directions and kept if it reaches the window length. See
Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting" (2003).

The corpus is scanned once. A size-capped Bloom filter drops non-matching fingerprints before the
join. A benchmark that saturates the filter makes the join larger but does not affect the results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    sort_array,
    zip_with,
)

from rosterlake.llm.arrays import (
    SequenceHasher,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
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
from rosterlake.llm.text import ALPHANUMERIC, TextBatch
from rosterlake.operators.joins import broadcast_if_small
from rosterlake.storage import materialize

# Maximum number of 64-bit cells in the Bloom filter. Each fingerprint sets three bits in one cell.
# The shifts select them from its middle bits, since winnowing biases the high bits.
MAX_FILTER_CELLS = 1 << 22
BLOOM_FILTER_SHIFTS = (22, 28, 34)

# Each seed holds a fingerprint, its word range, and the surrounding word hashes, nearest first.
SEEDS_TYPE = (
    "array<struct<fingerprint: long, start: long, end: long, "
    "before: array<long>, after: array<long>>>"
)


@dataclass(frozen=True)
class WinnowingConfig:
    """Window and k-gram sizes. Every match of at least ``window_words`` words is detected."""

    window_words: int = 10
    gram_words: int = 7

    def __post_init__(self) -> None:
        if not 1 <= self.gram_words <= self.window_words:
            raise ValueError(
                "a k-gram must have a word at least, and fit into the window"
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Find where word windows from ``benchmark`` (``item_id``, ``text``) occur in each document.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item shorter
    than a window is treated as a single window. An item without words never matches.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_hit`` (matched word count),
    ``spans`` (half-open ranges of matched word indices) and the sorted distinct ``item_ids``.
    Benchmark rows that share an ``item_id`` count as one item. Items with a null id count towards
    the matched words but are omitted from ``item_ids``.
    """
    word_counts, matches = _find_benchmark_matches(documents, benchmark, config)
    empty_item_ids = array().cast(matches.schema["item_ids"].dataType)
    return join_findings(word_counts, matches).select(
        "doc_id",
        "n_words",
        total_span_length(spans_or_empty()).alias("n_hit"),
        spans_or_empty().alias("spans"),
        coalesce("item_ids", empty_item_ids).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    _, matches = _find_benchmark_matches(documents, benchmark, config)
    return join_findings(
        select_keyed_rows(documents), matches.select(*DOCUMENT_KEY), "anti"
    ).select("row.*")


def _find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, config: WinnowingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_words`` for every row, and ``spans`` and ``item_ids`` for matched documents."""
    benchmark_seeds = materialize(_extract_benchmark_seeds(benchmark, config))
    document_seeds = materialize(
        _extract_document_seeds(documents, benchmark_seeds, config)
    )
    candidates = document_seeds.select(*DOCUMENT_KEY, inline("seeds")).join(
        broadcast_if_small(benchmark_seeds), "fingerprint"
    )
    extended = candidates.select(
        *DOCUMENT_KEY,
        "item_id",
        "needed",
        (col("start") - _common_prefix_length("before", "item_before")).alias("start"),
        (col("end") + _common_prefix_length("after", "item_after")).alias("end"),
    )
    matches = extended.filter(col("end") - col("start") >= col("needed")).distinct()
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    return document_seeds.drop("seeds"), merge_ranges(matches, item_ids)


def _common_prefix_length(left: str, right: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return array_position(array_append(is_equal, False), False) - 1


def _extract_benchmark_seeds(
    benchmark: DataFrame, config: WinnowingConfig
) -> DataFrame:
    """Return one row per item and fingerprint. ``needed`` is the minimum match length in words."""

    def winnow_batch(batch: pa.RecordBatch) -> Columns:
        ngrams = _NGrams(batch["text"], config)
        word_counts = ngrams.words.counts
        offsets = ngrams.words.bounds
        is_short = (word_counts > 0) & (word_counts < config.window_words)
        seeds = ngrams.seeds(
            [ngrams.winnowed(), (offsets[:-1][is_short], offsets[1:][is_short])]
        )
        min_match_words = np.minimum(word_counts, config.window_words)
        return {"item_id": batch["item_id"], "needed": min_match_words, "seeds": seeds}

    items = benchmark.select("item_id", col("text").cast("string").alias("text"))
    return (
        map_text_batches(
            items,
            winnow_batch,
            f"item_id {items.dtypes[0][1]}, needed long, seeds {SEEDS_TYPE}",
        )
        .select("item_id", "needed", inline("seeds"))
        .drop("start", "end")
        .withColumnsRenamed({"before": "item_before", "after": "item_after"})
    )


def _extract_document_seeds(
    documents: DataFrame, benchmark_seeds: DataFrame, config: WinnowingConfig
) -> DataFrame:
    """Return each row's ``n_words`` and the ``seeds`` that pass the Bloom filter.

    The winnowing guarantee does not cover items shorter than a window, so all n-grams of those
    lengths are checked as well.
    """
    bloom_filter = _BloomFilter(benchmark_seeds)
    short_items = benchmark_seeds.filter(col("needed") < config.window_words)
    short_lengths = short_items.agg(sort_array(collect_set("needed"))).first()[0]

    def winnow_batch(batch: pa.RecordBatch) -> Columns:
        ngrams = _NGrams(batch["text"], config)
        candidates = []
        for starts, ends in [
            ngrams.winnowed(),
            *map(ngrams.all_of_length, short_lengths),
        ]:
            is_candidate = bloom_filter.may_hold(ngrams.hasher.of(starts, ends))
            candidates.append((starts[is_candidate], ends[is_candidate]))
        key_columns = {name: batch[name] for name in DOCUMENT_KEY}
        return {
            **key_columns,
            "n_words": ngrams.words.counts,
            "seeds": ngrams.seeds(candidates),
        }

    schema = f"doc_id long, text_hash long, n_words long, seeds {SEEDS_TYPE}"
    return map_text_batches(select_keyed_texts(documents), winnow_batch, schema)


class _BloomFilter:
    """Size-capped blocked Bloom filter over seed fingerprints, built with a Spark aggregation."""

    def __init__(self, seeds: DataFrame) -> None:
        self.cells = np.zeros(
            min(MAX_FILTER_CELLS, 2 << seeds.count().bit_length()), np.int64
        )
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int((fingerprint >> {n}) & 63))"
            for n in BLOOM_FILTER_SHIFTS
        )
        cell_masks = (
            seeds.groupBy(
                col("fingerprint").bitwiseAND(len(self.cells) - 1).alias("cell")
            )
            .agg(bit_or(expr(bitmask_sql)).alias("bits"))
            .toArrow()
        )
        self.cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()

    def may_hold(self, fingerprints: np.ndarray) -> np.ndarray:
        cells = self.cells[fingerprints & (len(self.cells) - 1)]
        all_bits_set = 1
        for shift in BLOOM_FILTER_SHIFTS:
            all_bits_set = all_bits_set & (cells >> ((fingerprints >> shift) & 63))
        return all_bits_set > 0


class _NGrams:
    """Word n-grams of a text batch, represented as half-open ranges of word indices."""

    def __init__(self, column: pa.Array, config: WinnowingConfig) -> None:
        self.words = TextBatch(column, lower=True).runs(ALPHANUMERIC)
        self.hashes = self.words.hashes()
        self.hasher = SequenceHasher(self.hashes)
        self.window = config.window_words
        self.gram = config.gram_words

    def all_of_length(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        starts = self.words.window_starts(length)
        return starts, starts + length

    def winnowed(self) -> tuple[np.ndarray, np.ndarray]:
        """Select the k-gram with the smallest hash in each window, taking the rightmost on ties."""
        positions = np.arange(len(self.hashes) - self.gram + 1)
        gram_hashes = self.hasher.of(positions, positions + self.gram)
        n_windows = max(0, len(self.hashes) - self.window + 1)
        min_hashes = gram_hashes[:n_windows]
        argmins = np.zeros(n_windows, np.int32)
        for offset in range(1, self.window - self.gram + 1):
            shifted_hashes = gram_hashes[offset : offset + n_windows]
            argmins = np.maximum(
                argmins, (shifted_hashes <= min_hashes) * np.int32(offset)
            )
            min_hashes = np.minimum(min_hashes, shifted_hashes)
        window_starts = self.words.window_starts(self.window)
        selected_starts = window_starts + argmins[window_starts]
        starts = selected_starts[run_start_mask(selected_starts)]
        return starts, starts + self.gram

    def seeds(self, ranges: list[tuple[np.ndarray, np.ndarray]]) -> pa.ListArray:
        """Convert ranges to one ``SEEDS_TYPE`` list per text, with context to cover a window."""
        starts, ends = map(np.concatenate, zip(*ranges, strict=True))
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        ends = ends[order]
        offsets = self.words.bounds
        row_idx = np.searchsorted(offsets, starts, "right") - 1
        n_before = np.minimum(self.window - self.gram, starts - offsets[row_idx])
        n_after = np.minimum(self.window - self.gram, offsets[row_idx + 1] - ends)
        fields = {
            "fingerprint": self.hasher.of(starts, ends),
            "start": starts - offsets[row_idx],
            "end": ends - offsets[row_idx],
            "before": to_list_array(
                self.hashes[-concat_ranges(1 - starts, n_before)],
                lengths_to_offsets(n_before),
            ),
            "after": to_list_array(
                self.hashes[concat_ranges(ends, n_after)], lengths_to_offsets(n_after)
            ),
        }
        return to_list_array(
            pa.record_batch(fields).to_struct_array(), np.searchsorted(starts, offsets)
        )
