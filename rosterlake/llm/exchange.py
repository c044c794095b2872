"""Helpers that reduce shuffle cost: packed rows, tree aggregation of vectors, and top-N queries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    log2,
    shiftrightunsigned,
    signum,
    spark_partition_id,
    xxhash64,
)

from rosterlake.llm.arrays import to_binary_array, from_binary_array, run_start_mask
from rosterlake.llm.documents import Columns

PACKED_SCHEMA = "bucket long, owners binary, run_lengths binary"
MAX_RUN_LENGTH = 255
VECTOR_SCHEMA = "offset long, values binary"
VALUES_PER_ROW = 4096
# Number of input partitions combined into each partial sum of the tree aggregation.
FAN_IN = 1024


def pack_buckets(
    bucket: np.ndarray, owner: np.ndarray, **columns: np.ndarray
) -> Columns:
    """Pack each bucket into one ``PACKED_SCHEMA`` row, followed by ``columns`` as binary values.

    Element order is preserved within each bucket, and ``owner`` is run-length encoded.
    """
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    bucket, owner = bucket[order], owner[order]
    bucket_offsets = np.append(np.flatnonzero(run_start_mask(bucket)), len(order))
    is_run_start = run_start_mask(bucket, owner)
    is_run_start[::MAX_RUN_LENGTH] = True
    run_offsets = np.append(np.flatnonzero(is_run_start), len(order))
    bucket_run_offsets = np.searchsorted(run_offsets, bucket_offsets)
    return {
        "bucket": bucket[bucket_offsets[:-1]],
        "owners": to_binary_array(owner[run_offsets[:-1]], bucket_run_offsets),
        "run_lengths": to_binary_array(
            np.diff(run_offsets).astype(np.uint8), bucket_run_offsets
        ),
        **{
            name: to_binary_array(values[order], bucket_offsets)
            for name, values in columns.items()
        },
    }


def unpack_owners(packed: pa.Table) -> np.ndarray:
    """Decode the owner of each element from rows produced by ``pack_buckets``."""
    return np.repeat(
        from_binary_array(packed["owners"]),
        from_binary_array(packed["run_lengths"], np.uint8),
    )


def vector_to_rows(vector: np.ndarray) -> pa.RecordBatch:
    """Split a task's vector into ``VECTOR_SCHEMA`` rows for ``sum_vectors``."""
    offsets = np.arange(0, vector.size, VALUES_PER_ROW)
    values = to_binary_array(
        vector.astype(np.float32).ravel(), np.append(offsets, vector.size)
    )
    return pa.record_batch({"offset": offsets, "values": values})


def sum_vectors(chunks: DataFrame, size: int) -> np.ndarray:
    """Sum ``vector_to_rows`` output in a two-level tree, collecting only the ``size`` totals."""

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            values = from_binary_array(batch["values"], np.float32).reshape(
                batch.num_rows, -1
            )
            total = total + values.sum(axis=0, dtype=np.float64)
            offset = batch["offset"][:1]
        yield pa.record_batch(
            {"offset": offset, "values": [total.astype(np.float32).tobytes()]}
        )

    branch_chunks = chunks.withColumn("branch", floor(spark_partition_id() / FAN_IN))
    partial_sums = branch_chunks.groupBy("offset", "branch").applyInArrow(
        sum_chunks, VECTOR_SCHEMA
    )
    total = np.zeros(size, np.float32)
    for offset, values in (
        partial_sums.groupBy("offset").applyInArrow(sum_chunks, VECTOR_SCHEMA).collect()
    ):
        total[offset : offset + VALUES_PER_ROW] = np.frombuffer(values, np.float32)
    return total


def take_lowest_ranked(
    df: DataFrame, n: int, rank: Column, *tiebreakers: str
) -> DataFrame:
    """Return the ``n`` rows with the lowest integer ``rank``. Works best when low ranks are sparse.

    A plain limit would send ``n`` rows from every partition to a single task. To avoid that, rows
    are pre-filtered using a histogram of the rank's order of magnitude.
    """
    magnitude = (signum(rank) * floor(log2(F.abs(rank) + 1.0))).alias("magnitude")
    cumulative_count = 0
    for cutoff, count in sorted(df.groupBy(magnitude).count().collect()):
        if (cumulative_count := cumulative_count + count) >= n:
            df = df.filter(magnitude <= cutoff)
            break
    return df.orderBy(rank, *tiebreakers).limit(n)


def sample_rows_by_hash(df: DataFrame, n: int, key_column: str) -> DataFrame:
    """Sample ``n`` rows deterministically by the hash of ``key_column``, which must be unique."""
    return take_lowest_ranked(df, n, shiftrightunsigned(xxhash64(key_column), 1))
