"""Tests for per-task memory usage when writing and listing many files."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from rosterlake.operators.reshape import create_local_dataframe
from rosterlake.sources.files import list_files, write_files


def test_write_files_converts_content_to_python_strings_lazily(
    spark, tmp_path, monkeypatch
):
    files_df = create_local_dataframe(spark, [], "path string, content string")
    monkeypatch.setattr(type(files_df), "mapInArrow", lambda _df, func, _schema: func)
    write_task = write_files(files_df, str(tmp_path))
    # Synthetic file contents, 20 MB in total.
    batch = pa.record_batch(
        {"path": list(map(str, range(200))), "content": ["x" * 100_000] * 200}
    )
    pa.array(["Arrow imports its converters on first use"])
    tracemalloc.start()
    try:
        list(write_task(iter([batch])))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [file.stat().st_size for file in tmp_path.iterdir()] == [100_000] * 200
    assert peak_bytes < batch.nbytes / 4


def test_write_files_limits_arrow_batch_size(spark, tmp_path, configure):
    configure("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    # Synthetic file contents: one 9 MB file and 39 files of 1 MB each.
    content_expr = "repeat('x', if(id = 0, 9000000, 1000000)) AS content"
    files_df = spark.range(0, 40, 1, 1).selectExpr("string(id) AS path", content_expr)

    def count_files(batches):
        return (pa.record_batch({"files": [batch.num_rows]}) for batch in batches)

    batch_counts_df = write_files(files_df, str(tmp_path)).mapInArrow(
        count_files, "files long"
    )
    assert sum(row.files for row in batch_counts_df.collect()) == 40
    assert sum(file.stat().st_size for file in tmp_path.iterdir()) == 48_000_000
    assert (
        max(
            row.files
            for row in files_df.mapInArrow(count_files, "files long").collect()
        )
        <= 5
    )


def test_list_files_memory_stays_bounded_as_file_count_grows(
    spark, tmp_path, monkeypatch
):
    paths_df = create_local_dataframe(spark, [], "path string")
    monkeypatch.setattr(type(paths_df), "mapInArrow", lambda _df, func, _schema: func)
    monkeypatch.setattr("rosterlake.sources.files.ROWS_PER_BATCH", 100)
    list_task = list_files(paths_df, str(tmp_path))

    def measure_peak_memory(num_files: int) -> int:
        folder = tmp_path / str(num_files) / "März"
        folder.mkdir(parents=True)
        for i in range(num_files):
            (folder / f"{i}.csv").touch()
        batch = pa.record_batch({"path": [str(num_files)]})
        tracemalloc.start()
        try:
            assert (
                sum(output_batch.num_rows for output_batch in list_task(iter([batch])))
                == num_files
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    baseline_bytes = measure_peak_memory(500)
    assert measure_peak_memory(10_000) < 2 * baseline_bytes
