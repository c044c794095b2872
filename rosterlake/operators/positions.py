"""Select Parquet rows by file position to avoid shuffling wide rows.

Rows are selected using a narrow projection, and the result is joined back to the scan as bitmaps
with one bit per row. The files are read twice and must not change between reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from rosterlake.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    join_null_safe,
)
from rosterlake.storage import materialize

BLOCK = ("_file", "_block")
POSITION = (*BLOCK, "_offset")
ROWS_PER_BLOCK = 4096


def with_position(scan_df: DataFrame) -> DataFrame:
    """Add ``POSITION`` columns that uniquely identify rows of a Parquet scan, even duplicates."""
    return scan_df.selectExpr(
        "*",
        "xxhash64(_metadata.file_path) AS _file",
        f"_metadata.row_index DIV {ROWS_PER_BLOCK} AS _block",
        f"_metadata.row_index % {ROWS_PER_BLOCK} AS _offset",
    )


def build_position_bitmaps(positions_df: DataFrame, *file_cols: str) -> DataFrame:
    """Aggregate row positions into one ``_bits`` bitmap per block and materialize the result.

    ``file_cols`` are included in the output and must be constant within each file.
    """
    bitmap_expr = (
        f"substring(bitmap_construct_agg(_offset), 1, {ROWS_PER_BLOCK // 8}) AS _bits"
    )
    # Repartition first so that each task does not shuffle a nearly empty bitmap for every block.
    grouped = positions_df.repartition(*BLOCK).groupBy(*BLOCK, *file_cols)
    return materialize(grouped.agg(expr(bitmap_expr)))


def split_by_bitmaps(
    scan_df: DataFrame, bitmaps_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a Parquet scan into (matched, unmatched) rows by whether each row's bit is set."""
    byte_expr = "int(conv(hex(substring(_bits, int(_offset DIV 8) + 1, 1)), 16, 10))"
    is_set = expr(f"getbit({byte_expr}, int(_offset % 8)) <=> 1")
    lookup_df = broadcast_if_small(bitmaps_df.select(*BLOCK, "_bits"))
    joined_df = with_position(scan_df).join(lookup_df, list(BLOCK), "left")
    matched_df, unmatched_df = (
        joined_df.filter(cond).select(*scan_df.columns) for cond in (is_set, ~is_set)
    )
    return matched_df, unmatched_df


def split_by_keys(
    scan_df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a Parquet scan into (matched, unmatched) rows using a null-safe join to ``keys_df``.

    If ``keys_df`` is too large to broadcast, the key join shuffles only the key and position
    columns of ``scan_df``.
    """
    on = keys_df.columns
    if fits_broadcast(keys_df):
        keys_df = broadcast(keys_df)
        return join_null_safe(scan_df, keys_df, on, "semi"), join_null_safe(
            scan_df, keys_df, on, "anti"
        )
    positions_df = with_position(scan_df).select(*on, *POSITION)
    return split_by_bitmaps(
        scan_df,
        build_position_bitmaps(
            join_null_safe(positions_df, keys_df.hint("merge"), on, "semi")
        ),
    )
