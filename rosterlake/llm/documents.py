"""Process documents in size-limited batches and join the results back to the source rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    xxhash64,
)

from rosterlake.llm.arrays import lengths_to_offsets
from rosterlake.operators.joins import broadcast_if_small, join_null_safe
from rosterlake.storage import materialize

# Composite key that identifies a document even when ids are null or duplicated.
DOCUMENT_KEY = ["doc_id", "text_hash"]
# Text bytes per batch, sized so that the derived arrays fit in the CPU cache.
BATCH_BYTES = 1 << 19

Columns = Mapping[str, np.ndarray | pa.Array]


def select_keyed_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and ``text``, followed by ``extra_columns``."""
    text = col("text").cast("string")
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
        *extra_columns,
    )


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select the key and text, nesting all input columns in ``row`` to avoid name collisions."""
    return select_keyed_texts(documents, struct("*").alias("row"))


def sanitize_utf8(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing invalid UTF-8 bytes with U+FFFD."""
    return select_keyed_texts(documents).select(
        "doc_id", make_valid_utf8("text").alias("text")
    )


def join_findings(df: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Null-safe join on ``DOCUMENT_KEY``, broadcasting small ``findings`` to avoid a shuffle."""
    return join_null_safe(
        df, broadcast_if_small(materialize(findings)), DOCUMENT_KEY, how
    )


def split_batch(
    batch: pa.RecordBatch, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of up to ``max_bytes`` of text. Oversized rows get their own slice."""
    start = 0
    offsets = lengths_to_offsets(
        pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    )
    while start < batch.num_rows:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield batch[start:end]
        start = end


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Apply ``split_batch`` to each of a task's input batches and yield the slices.

    Unused memory is released after each batch. Arrow's allocator would otherwise retain it for the
    lifetime of the worker, which is reused for other operators.
    """
    for batch in batches:
        yield from split_batch(batch, max_bytes)
        pa.default_memory_pool().release_unused()


def map_text_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each batch of rows. It must return columns in ``schema`` order."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, batch_bytes):
            yield pa.record_batch(dict(transform(batch)))

    return df.mapInArrow(process_partition, schema)


def merge_ranges(ranges: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge each document's half-open ranges (``start``, ``end``) into sorted, disjoint ``spans``.

    Starts and ends are sorted independently. A new span begins wherever a start exceeds the
    previous end.
    """
    sorted_endpoints = ranges.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("end")).alias("ends"),
        *aggregates,
    )
    spans_sql = """zip_with(
        filter(starts, (at, i) -> i = 0 OR at > get(ends, i - 1)),
        filter(ends, (at, i) -> i = size(ends) - 1 OR at < get(starts, i + 1)),
        (first, last) -> named_struct('start', first, 'end', last))"""
    return sorted_endpoints.withColumn("spans", expr(spans_sql)).drop("starts", "ends")


def spans_or_empty() -> Column:
    """Return ``spans``, defaulting to an empty array for documents unmatched in a left join."""
    return coalesce("spans", array().cast("array<struct<start: long, end: long>>"))


def total_span_length(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
