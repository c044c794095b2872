"""Operators for time series with at most one row per key and date.

The date range bounds the length of each series, so per-key window partitions stay small no matter
how often a key was ingested. Deduplicate or aggregate first; do not pass raw records.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, last, row_number, struct, unix_date


def collect_distinct_dates(
    df: DataFrame, *date_cols: str
) -> list[set[datetime.date | None]]:
    """Collect each date column's distinct values from input of any size, with null as None."""
    exploded_df = df.selectExpr(f"posexplode(array({', '.join(date_cols)}))")
    rows = exploded_df.distinct().collect()
    return [
        {day for pos, day in rows if pos == index} for index in range(len(date_cols))
    ]


def trailing_window_sql(
    order_col: str, partition_cols: Sequence[str] = (), n_rows: int = 7
) -> str:
    """Build a SQL window spec over the last ``n_rows`` rows, including the current row.

    The frame is row-based, so it spans gaps in the dates.
    """
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)} " if partition_cols else ""
    )
    return f"({partition_clause}ORDER BY {order_col} ROWS {n_rows - 1} PRECEDING)"


def consecutive_run_id(date_col: str, partition_cols: Sequence[str]) -> Column:
    """Return an ID for each run of consecutive dates within a key (gaps and islands)."""
    return unix_date(date_col) - row_number().over(
        Window.partitionBy(*partition_cols).orderBy(date_col)
    )


def as_of_join(
    events_df: DataFrame,
    snapshots_df: DataFrame,
    key_cols: Sequence[str],
    event_date: str,
    snapshot_date: str,
) -> DataFrame:
    """Join each event to the latest snapshot for its key on or before the event date.

    Unmatched events are kept with null snapshot columns. Both sides are unioned into one timeline
    per key, which needs a single shuffle and never matches an event to more than one snapshot.
    """
    value_cols = [name for name in snapshots_df.columns if name not in key_cols]
    timeline_df = events_df.withColumn("_date", col(event_date)).unionByName(
        snapshots_df.filter(col(snapshot_date).isNotNull()).select(
            *key_cols,
            col(snapshot_date).alias("_date"),
            struct(*value_cols).alias("_snapshot"),
        ),
        allowMissingColumns=True,
    )
    is_event = col("_snapshot").isNull()
    fill_window = (
        Window.partitionBy(*key_cols)
        .orderBy("_date", is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline_df.withColumn(
            "_known", last("_snapshot", ignorenulls=True).over(fill_window)
        )
        .filter(is_event)
        .select(*events_df.columns, "_known.*")
    )
