"""Test selecting stored rows by their row position within each file."""

from __future__ import annotations

from rosterlake.operators.positions import (
    ROWS_PER_BLOCK,
    build_position_bitmaps,
    split_by_bitmaps,
    with_position,
)


def test_position_bitmaps_select_same_rows_across_blocks_and_files(
    spark, tmp_path, any_size
):
    row_count = 5 * ROWS_PER_BLOCK
    path = str(tmp_path / "rows")
    spark.range(0, row_count, 1, 2).write.parquet(path)
    stored = spark.read.parquet(path)
    selected = with_position(stored).filter(f"id % 3 = 0 AND id < {3 * ROWS_PER_BLOCK}")
    matched_ids, unmatched_ids = (
        sorted(row.id for row in df.collect())
        for df in split_by_bitmaps(stored, build_position_bitmaps(selected))
    )
    assert matched_ids == list(range(0, 3 * ROWS_PER_BLOCK, 3))
    assert unmatched_ids == sorted(set(range(row_count)) - set(matched_ids))
