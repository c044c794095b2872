"""Word shingle sets for texts, pruned to the shingles that occur in multiple sets.

A single shuffle of hashes counts the sets containing each shingle. Sets with too many unshared
shingles cannot reach the similarity threshold and are filtered out here, which removes most sets.
"""

from __future__ import annotations

import itertools
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, pmod

from rosterlake.llm.adaptive_prefix import min_overlap
from rosterlake.llm.arrays import (
    HashLookup,
    SequenceHasher,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    segment_sums,
    mix64,
    owners,
    concat_ranges,
    run_start_mask,
)
from rosterlake.llm.documents import (
    DOCUMENT_KEY,
    Columns,
    map_text_batches,
    split_batch,
)
from rosterlake.llm.exchange import (
    PACKED_SCHEMA,
    take_lowest_ranked,
    pack_buckets,
    unpack_owners,
)
from rosterlake.llm.text import NON_SPACE, TextBatch

BATCH_BYTES = 4 << 20
SHINGLES_PER_BUCKET = 2_400_000
# A shingle is common if it occurs in at least this many sets of one batch. The most frequent ones
# are counted up front and bucketed by set ID instead of shingle hash to avoid skew.
MIN_BATCH_FREQUENCY = 8
MAX_COMMON_SHINGLES = 250_000


def assign_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Assign each row a set ID. Each batch's first row also holds the batch's ``common`` shingles."""

    def summarize_batch(batch: pa.RecordBatch) -> Columns:
        sets = _ShingleSets(batch, shingle_words)
        shingles, counts = np.unique(sets.postings()[0], return_counts=True)
        is_common = counts >= MIN_BATCH_FREQUENCY
        common = pa.StructArray.from_arrays(
            [shingles[is_common], counts[is_common]], ["shingle", "n_sets"]
        )
        return {
            **{name: batch[name] for name in DOCUMENT_KEY},
            "set_id": sets.ids,
            "n_shingles": sets.sizes,
            "common": to_list_array(
                common, np.append(0, np.full(batch.num_rows, len(common)))
            ),
        }

    schema = (
        "doc_id long, text_hash long, set_id long, n_shingles long, "
        "common array<struct<shingle: long, n_sets: long>>"
    )
    return map_text_batches(texts, summarize_batch, schema, BATCH_BYTES)


def build_candidate_sets(
    texts: DataFrame,
    members: DataFrame,
    sets: DataFrame,
    shingle_words: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the sets with enough shared shingles to possibly reach ``threshold``.

    ``shingles`` holds only the shared shingles, rarest first; the first ``n_prefix`` fall in the
    minimal prefix. ``members`` maps the texts to their sets, and ``sets`` has one row per distinct
    set with its ``set_id``, ``n_shingles`` and ``n_rows``.
    """
    common = _build_frequent_shingle_lookup(members)
    n_buckets = (
        1 + (sets.agg(F.sum("n_shingles")).first()[0] or 0) // SHINGLES_PER_BUCKET
    )

    def bucket_by_shingle(batch: pa.RecordBatch) -> Columns:
        shingles, set_ids = _ShingleSets(batch, shingle_words).postings()
        bucket = np.where(common.get(shingles, 0) > 0, set_ids, shingles) % n_buckets
        return pack_buckets(bucket, set_ids, shingles=shingles)

    def bucket_shared_by_set(bucket: pa.Table) -> pa.Table:
        shingles, set_ids, log_frequencies = _build_shared_postings(bucket, common)
        return pa.table(
            pack_buckets(
                set_ids % n_buckets, set_ids, shingles=shingles, rarity=log_frequencies
            )
        )

    def assemble_sets(shared_postings: pa.Table, set_metadata: pa.Table) -> pa.Table:
        return _build_ordered_sets(
            shared_postings, set_metadata.sort_by("set_id"), threshold
        )

    postings_schema = f"{PACKED_SCHEMA}, shingles binary"
    bucketed_sets = sets.withColumn("bucket", pmod("set_id", lit(n_buckets)))
    return (
        map_text_batches(
            texts.select("text"), bucket_by_shingle, postings_schema, BATCH_BYTES
        )
        .groupBy("bucket")
        .applyInArrow(bucket_shared_by_set, f"{postings_schema}, rarity binary")
        .groupBy("bucket")
        .cogroup(bucketed_sets.groupBy("bucket"))
        .applyInArrow(
            assemble_sets,
            "set_id long, n_shingles long, n_rows long, n_prefix long, shingles array<long>",
        )
    )


class _ShingleSets:
    """The distinct shingle hashes and set ID of each text in a batch."""

    def __init__(self, batch: pa.RecordBatch, shingle_words: int) -> None:
        chunks = (
            _distinct_shingles(sub_batch["text"], shingle_words)
            for sub_batch in split_batch(batch)
        )
        self.shingles, self.sizes = map(np.concatenate, zip(*chunks, strict=True))
        self.ids = mix64(segment_sums(self.shingles, lengths_to_offsets(self.sizes)))

    def postings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of shingles and set IDs, deduplicating identical sets."""
        set_ids, first_indices = np.unique(self.ids, return_index=True)
        positions = concat_ranges(
            lengths_to_offsets(self.sizes)[first_indices], self.sizes[first_indices]
        )
        return self.shingles[positions], np.repeat(set_ids, self.sizes[first_indices])


def _distinct_shingles(
    column: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = TextBatch(column, lower=True).runs(NON_SPACE)
    width = np.minimum(words.counts, shingle_words)
    counts = words.counts - width + (width > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    shingles = SequenceHasher(words.hashes()).of(
        starts, starts + np.repeat(width, counts)
    )
    offsets = lengths_to_offsets(counts)
    for start, end in itertools.pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles, owners(offsets))
    return shingles[distinct_mask], segment_sums(distinct_mask, offsets)


def _build_frequent_shingle_lookup(members: DataFrame) -> HashLookup:
    """Map the most frequent shingles to set counts, summed over batches where they are common."""
    batch_counts = members.select(inline("common"))
    total_counts = batch_counts.groupBy("shingle").agg(F.sum("n_sets").alias("n_sets"))
    common = take_lowest_ranked(
        total_counts, MAX_COMMON_SHINGLES, -col("n_sets"), "shingle"
    ).toArrow()
    return HashLookup(common["shingle"].to_numpy(), common["n_sets"].to_numpy())


def _build_shared_postings(
    bucket: pa.Table, common: HashLookup
) -> tuple[np.ndarray, ...]:
    """Return the bucket's shingles that occur in multiple sets, with set IDs and log frequencies."""
    shingles = from_binary_array(bucket["shingles"])
    repeated_shingles = np.union1d(_find_duplicates(shingles), common.keys)
    is_repeated = HashLookup(
        repeated_shingles, np.ones(len(repeated_shingles), bool)
    ).get(shingles, False)
    shingles = shingles[is_repeated]
    set_ids = unpack_owners(bucket)[is_repeated]

    order = np.lexsort((shingles, set_ids))
    order = order[run_start_mask(shingles[order], set_ids[order])]
    shingles = shingles[order]
    set_ids = set_ids[order]
    unique_shingles, inverse, bucket_counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    precomputed_counts = common.get(unique_shingles, 0)
    n_sets = np.where(precomputed_counts > 0, precomputed_counts, bucket_counts)[
        inverse
    ]
    is_shared = n_sets > 1
    return (
        shingles[is_shared],
        set_ids[is_shared],
        (4 * np.log2(n_sets[is_shared])).astype(np.uint8),
    )


def _find_duplicates(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[~run_start_mask(sorted_values)]


def _build_ordered_sets(
    postings: pa.Table, sets: pa.Table, threshold: Fraction
) -> pa.Table:
    """Group a bucket's shared shingles into candidate sets. ``sets`` must be sorted by ID."""
    set_indices = np.searchsorted(sets["set_id"].to_numpy(), unpack_owners(postings))
    n_shared = np.bincount(set_indices, minlength=sets.num_rows)
    n_prefix = n_shared - min_overlap(sets["n_shingles"].to_numpy(), threshold) + 1
    is_candidate = n_prefix > 0
    mask = is_candidate[set_indices]
    shingles = from_binary_array(postings["shingles"])[mask]
    order = np.lexsort(
        (
            shingles,
            from_binary_array(postings["rarity"], np.uint8)[mask],
            set_indices[mask],
        )
    )
    return (
        sets.select(["set_id", "n_shingles", "n_rows"])
        .filter(is_candidate)
        .append_column("n_prefix", pa.array(n_prefix[is_candidate]))
        .append_column(
            "shingles",
            to_list_array(shingles[order], lengths_to_offsets(n_shared[is_candidate])),
        )
    )
