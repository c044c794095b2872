"""Helpers to compare a DataFrame with expected rows or a DuckDB query over the same export."""

from __future__ import annotations

import contextlib
import io
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from rosterlake.inputs import SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the export."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[dict]:
    result = connect_duckdb(data_dir).sql(sql)
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(sql)
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, types, strict=True))
    assert_rows_equal(actual_df, expected.fetchall())


def assert_rows_equal(
    actual_df: DataFrame, expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, tolerating float error from summation order."""
    expected_rows = _sort_rows(
        expected.collect() if isinstance(expected, DataFrame) else expected
    )
    actual_rows = _sort_rows(actual_df.collect())
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))
    assert len(actual_rows) == len(expected_rows)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``, one operator per line."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so rounding errors cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)
