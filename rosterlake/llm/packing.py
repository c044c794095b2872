"""Pack tokenized documents into training sequences, splitting only those longer than a sequence.

Only the histogram of piece lengths is collected to the driver. ``linear_grouping`` turns it into
numbered slots per length, Spark numbers the pieces of each length, and piece n goes to slot n.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from rosterlake.llm.arrays import to_binary_array, lengths_to_offsets, owners
from rosterlake.llm.documents import sanitize_utf8
from rosterlake.llm.linear_grouping import Placement, plan_packing
from rosterlake.llm.tokenizer import Vocabulary, make_chunk_encoder, map_chunks
from rosterlake.storage import materialize

SEQUENCE_TOKENS = 2048


def tokenize_and_split(
    documents_df: DataFrame,
    vocabulary: Vocabulary | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row's text, append ``eos_id``, and split it into pieces of ``capacity`` tokens.

    Only the first piece may be shorter. Returns ``doc_id``, ``piece`` (zero-based), ``start``
    (token offset in the document), ``length`` and ``ids`` (little-endian uint32). A null or empty
    text yields a single one-token piece. Input rows are not deduplicated.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold a token at least")
    vocabulary = vocabulary or Vocabulary()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, ids, bounds in map_chunks(batches, make_chunk_encoder(vocabulary)):
            ids_with_eos = np.insert(ids, bounds[1:], eos_id)
            yield _pieces(rows["doc_id"], ids_with_eos, np.diff(bounds) + 1, capacity)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return sanitize_utf8(documents_df).mapInArrow(tokenize_partition, schema)


def place_pieces(
    pieces_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    n_groups: int = 64,
    small_fraction: float = 0.25,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to pieces (``doc_id``, ``piece``, ``length``, ...).

    Existing columns with those two names are overwritten; all others are preserved. Sequences are
    numbered from zero and filled contiguously from offset zero. Raises ValueError if a length is
    null or outside 1 to ``capacity``. See ``plan_packing`` for ``n_groups`` and ``small_fraction``.
    """
    materialized_df = materialize(
        pieces_df.select(
            struct("*").alias("row"),
            col("length").cast("long").alias("length"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    counts_df = materialize(
        materialized_df.groupBy(length_or_zero.alias("length")).count()
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts_df.collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    placement = _lookup_placement(
        plan_packing(histogram, n_groups, small_fraction), histogram
    )
    output_row = col("row")
    for name in ("sequence_id", "offset"):
        output_row = output_row.withField(name, col("place")[name])
    numbered_df = _number_pieces_by_length(materialized_df, counts_df).select(
        "row", placement.alias("place")
    )
    return numbered_df.select(output_row.alias("row")).select("row.*")


def assemble_sequences(placed_df: DataFrame) -> DataFrame:
    """Return ``n_tokens``, concatenated ``ids`` and ordered ``pieces`` for each ``sequence_id``."""
    metadata_columns = ("offset", "doc_id", "piece", "start", "length")
    sequences_df = placed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(*metadata_columns, "ids"))).alias("parts"),
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def build_packing_manifest(
    documents_df: DataFrame, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Return each document piece's placement, with an ``ids_crc32`` checksum instead of ``ids``."""
    pieces_df = tokenize_and_split(documents_df, vocabulary)
    return place_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
    doc_index = owners(piece_offsets)
    piece_index = np.arange(len(doc_index)) - piece_offsets[doc_index]
    end = ((doc_lengths - 1) % capacity + 1)[doc_index] + piece_index * capacity
    length = np.minimum(end, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": to_binary_array(ids, lengths_to_offsets(length)),
        }
    )


def _number_pieces_by_length(pieces_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Assign each piece a zero-based ``number`` among the pieces of the same length.

    The n pieces of each length are salted into sqrt(n) buckets, which keeps window partitions small
    both within and across buckets. ``counts_df`` has at most one row per possible length.
    """
    piece_hash = xxhash64(coalesce("row.doc_id", "serial"), "row.piece")
    salted_df = pieces_df.join(broadcast(counts_df), "length").select(
        *pieces_df.columns, pmod(piece_hash, ceil(sqrt("count"))).alias("lot")
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    offsets_df = (
        salted_df.groupBy("length", "lot")
        .count()
        .withColumn("earlier", running_count - col("count"))
    )
    bucket_window = Window.partitionBy("length", "lot").orderBy(
        "row.doc_id", "row.piece", "serial"
    )
    return salted_df.join(offsets_df.hint("merge"), ["length", "lot"]).withColumn(
        "number", col("earlier") + row_number().over(bucket_window) - 1
    )


def _lookup_placement(placements: list[Placement], histogram: np.ndarray) -> Column:
    """Build a column that maps a piece's ``length`` and ``number`` to its sequence and offset."""
    plan = np.array(sorted(placements), np.int64).reshape(-1, len(Placement._fields))
    _, first_sequence, n_sequences, per_sequence, offset = plan.T.copy()
    run_starts = lengths_to_offsets(n_sequences * per_sequence)
    length_starts = lengths_to_offsets(histogram)

    @arrow_udf("sequence_id long, offset long")
    def look_up(lengths: pa.Array, piece_numbers: pa.Array) -> pa.Array:
        length = lengths.to_numpy()
        global_slot = length_starts[length] + piece_numbers.to_numpy()
        run = np.searchsorted(run_starts, global_slot, "right") - 1
        sequence, slot = np.divmod(global_slot - run_starts[run], per_sequence[run])
        fields = [first_sequence[run] + sequence, offset[run] + slot * length]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return look_up("length", "number")
