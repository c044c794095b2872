"""Exact box plot statistics.

Both operators return, per group with a non-null value: ``n``, ``min_value``, ``q1``, ``median``,
``q3``, ``max_value``, ``lower_whisker``, ``upper_whisker`` and the number of ``outliers``.
The whiskers are the most extreme values that are not outliers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    count,
    count_if,
    size,
    sort_array,
    when,
)

from rosterlake.functions.quartiles import (
    QUARTILES,
    array_quantile,
    ranked_quantile,
    outlier_direction,
)
from rosterlake.operators.joins import lookup_join
from rosterlake.operators.ranking import number_rows


def box_stats(
    df: DataFrame, group_cols: Sequence[str], metric: str, id_col: str
) -> DataFrame:
    """Compute box plot statistics for groups of any size.

    ``id_col`` must uniquely identify each row within its group.
    """
    value = col(metric)
    values_df = df.filter(value.isNotNull()).select(*group_cols, metric, id_col)
    numbered_df = number_rows(values_df, [metric, id_col], group_cols)
    quartiles_df = numbered_df.groupBy(*group_cols).agg(
        *(
            ranked_quantile(value, col("position"), col("group_size"), p).alias(name)
            for name, p in QUARTILES.items()
        )
    )
    is_inlier = _inside_fences(value)
    return (
        lookup_join(numbered_df.select(*values_df.columns), quartiles_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n"),
            F.min(value).alias("min_value"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.max(value).alias("max_value"),
            F.min(when(is_inlier, value)).alias("lower_whisker"),
            F.max(when(is_inlier, value)).alias("upper_whisker"),
            count_if(~is_inlier).alias("outliers"),
        )
    )


def daily_box_stats(
    daily_df: DataFrame, group_cols: Sequence[str], metric: str
) -> DataFrame:
    """Compute box plot statistics in one aggregation for groups with at most one value per day."""
    values = col("values")
    return (
        daily_df.filter(col(metric).isNotNull())
        .groupBy(*group_cols)
        .agg(count("*").alias("n"), sort_array(collect_list(metric)).alias("values"))
        .withColumns({name: array_quantile(values, p) for name, p in QUARTILES.items()})
        .withColumn("inside", F.filter(values, _inside_fences))
        .select(
            *group_cols,
            "n",
            array_min(values).alias("min_value"),
            *QUARTILES,
            array_max(values).alias("max_value"),
            array_min("inside").alias("lower_whisker"),
            array_max("inside").alias("upper_whisker"),
            (col("n") - size("inside")).alias("outliers"),
        )
    )


def _inside_fences(value: Column) -> Column:
    return outlier_direction(value, col("q1"), col("q3")).isNull()
