"""Exact row numbers, ranks and top-N results for groups of any size.

A window function sorts each group in a single task. These operators use a range-partitioned sort
instead, so they handle skewed groups (a state with a third of all providers) and ungrouped data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from rosterlake.operators.joins import join_null_safe, lookup_join
from rosterlake.storage import materialize


def number_rows(
    df: DataFrame, order_cols: Sequence[Column | str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``.

    ``order_cols`` must uniquely order the rows of a group, which also lets the sort split repeated
    values across partitions. Each sorted partition is numbered locally and offset by the row counts
    of earlier partitions. The sort is materialized because Spark resamples range bounds on each run.
    """
    sorted_df = materialize(
        df.orderBy(*group_cols, *order_cols).withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_slice")) - col("_rows")
    offsets_df = (
        sorted_df.groupBy(*group_cols, "_slice")
        .agg(count("*").alias("_rows"), F.min("_serial").alias("_first_serial"))
        .select(
            *group_cols,
            "_slice",
            (preceding_rows + 1 - col("_first_serial")).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    return join_null_safe(
        sorted_df, offsets_df, [*group_cols, "_slice"], "left"
    ).select(
        *df.columns, (col("_serial") + col("_shift")).alias("position"), "group_size"
    )


def rank_with_ties(numbered_df: DataFrame, tie_cols: Sequence[str]) -> DataFrame:
    """Add ``rank`` to numbered rows as the minimum position among rows with equal ``tie_cols``."""
    ties_df = (
        numbered_df.groupBy(*tie_cols)
        .agg(F.min("position").alias("rank"), count("*").alias("_tied"))
        .filter("_tied > 1")
        .drop("_tied")
    )
    ranked_df = lookup_join(numbered_df, ties_df, tie_cols, "left")
    return ranked_df.withColumn("rank", coalesce("rank", "position"))


def ntile_bucket(n_buckets: int) -> Column:
    """Assign each numbered row to one of ``n_buckets`` equal-sized buckets, starting at 1."""
    return expr(f"CAST(1 + {n_buckets:d} * (position - 1) DIV group_size AS INT)")


def top_n(
    df: DataFrame,
    metric: str,
    tiebreak_col: str,
    n: int = 5,
    largest: bool = True,
    omit_zero: bool = True,
) -> DataFrame:
    """Return the ``n`` rows with the largest or smallest ``metric``, with a 1-based ``position``.

    Nulls are always excluded. Each task emits only its local top ``n`` rows.
    """
    value = col(metric)
    order_cols = [value.desc() if largest else value.asc(), asc(tiebreak_col)]
    top_df = (
        df.filter(value != 0 if omit_zero else value.isNotNull())
        .orderBy(*order_cols)
        .limit(n)
    )
    return top_df.withColumn("position", row_number().over(Window.orderBy(*order_cols)))
