"""Deduplicate records to one version per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rosterlake.session import limit_shuffle_tasks
from rosterlake.storage import estimate_size_bytes


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    *,
    columns: Sequence[str] | None = None,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the latest row per key: the maximum by ``order_cols``, then by the other columns.

    Null is a valid key value and sorts lowest. The remaining columns break ties from left to right,
    so the result is deterministic regardless of input order or task retries. Partial aggregation
    reduces each task's rows to one per key before the shuffle, so hot keys do not cause skew.
    The session's shuffle partition count is raised to match the size of the input files of ``df``.

    ``columns`` selects the output columns. ``totals`` maps additional column names to SQL
    aggregates over all versions of a key; input columns with those names are not compared.
    """
    if not df.isStreaming:
        spark = df.sparkSession
        limit_shuffle_tasks(
            spark, estimate_size_bytes(spark, map(unquote, df.inputFiles()))
        )
    totals = totals or {}
    record_cols = [name for name in df.columns if name not in totals]
    sort_exprs = (
        f"`{name}`"
        for name in dict.fromkeys([*order_cols, *record_cols])
        if name not in key_cols
    )
    aggregates = {"_winner": f"max(struct({', '.join(sort_exprs)}))", **totals}
    select_exprs = (
        f"`{name}`" if name in key_cols else f"_winner.`{name}`"
        for name in columns or record_cols
    )
    return (
        df.groupBy(*key_cols)
        .agg(*(expr(f"{sql} AS `{name}`") for name, sql in aggregates.items()))
        .selectExpr(*select_exprs, *totals)
    )
