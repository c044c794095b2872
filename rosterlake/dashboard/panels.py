"""Build each dashboard panel's dataset from the daily, provider or state aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    inline,
    lit,
    row_number,
    struct,
)

from rosterlake.functions.arithmetic import clip_upper, zero_if_null
from rosterlake.operators.boxes import box_stats, daily_box_stats
from rosterlake.operators.ranking import number_rows, top_n
from rosterlake.operators.reshape import union_labelled

# Maps each charted daily metric to its rolling average column.
TREND_METRICS = {"occupancy_rate": "occ_7d", "hrs_per_res": "hpr_7d"}
SCATTER_OUTCOMES = ("num_complaints", "readmission_rate", "rn_turnover")
# A few providers are extreme staffing outliers; capping them keeps the rating box plots readable.
HOURS_PER_RESIDENT_CAP = 1.3


def filter_options(
    daily_df: DataFrame, providers_df: DataFrame, states_df: DataFrame
) -> DataFrame:
    """Return the available filter options as ``kind``, ``position`` and ``value``.

    The kinds are 'min_date', 'max_date', 'state' and 'provider'.
    """
    date_bounds_df = daily_df.agg(
        lit(1).cast("bigint").alias("position"),
        F.min("date").cast("string").alias("min_date"),
        F.max("date").cast("string").alias("max_date"),
    ).unpivot("position", ["min_date", "max_date"], "kind", "value")
    option_dfs = {
        "state": states_df.selectExpr("state AS value"),
        "provider": providers_df.selectExpr("provider_id AS value"),
    }
    numbered_df = number_rows(
        union_labelled("kind", option_dfs).dropna(), ["value"], ["kind"]
    )
    return numbered_df.select("kind", "position", "value").unionByName(date_bounds_df)


def compute_kpis(daily_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the four dashboard KPIs. Both averages weight each day equally."""
    return daily_df.groupBy(*group_cols).agg(
        zero_if_null(F.sum("num_patients")).alias("total_residents"),
        zero_if_null(F.sum("rn_hours")).alias("total_rn_hours"),
        avg("hrs_per_res").alias("hrs_per_res"),
        avg("occupancy_rate").alias("occupancy_rate"),
    )


def build_trend_lines(daily_df: DataFrame, padding: float = 0.2) -> DataFrame:
    """Return daily and rolling values per metric, padding axes by a fraction of the daily range."""
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            "date",
            col(metric).alias("value"),
            col(rolling_col).alias("rolling_value"),
        )
        for metric, rolling_col in TREND_METRICS.items()
    ]
    window = Window.partitionBy("metric")
    min_value = F.min("value").over(window)
    max_value = F.max("value").over(window)
    margin = padding * (max_value - min_value)
    points_df = daily_df.select(inline(array(*metric_structs)))
    return points_df.withColumns(
        {"axis_min": min_value - margin, "axis_max": max_value + margin}
    )


def compute_weekday_box_stats(daily_df: DataFrame) -> DataFrame:
    """Compute box plot statistics for each daily metric by day of the week."""
    unpivoted_df = daily_df.unpivot(
        "day_of_week_name", list(TREND_METRICS), "metric", "value"
    )
    return daily_box_stats(unpivoted_df, ["metric", "day_of_week_name"], "value")


def compute_rating_box_stats(
    providers_df: DataFrame, cap: float = HOURS_PER_RESIDENT_CAP
) -> DataFrame:
    """Compute box plot statistics of rated providers' capped hours per resident, by quality rating."""
    rated_df = providers_df.filter("qm_rating IS NOT NULL")
    capped_df = rated_df.withColumn("value", clip_upper(col("avg_hrs_per_res"), cap))
    return box_stats(capped_df, ["qm_rating"], "value", "provider_id")


def unpivot_outcomes(
    providers_df: DataFrame, outcome_cols: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot to one row per provider and outcome, dropping null staffing or outcome values."""
    return (
        providers_df.withColumns(
            {name: col(name).cast("double") for name in outcome_cols}
        )
        .unpivot(
            ["avg_hrs_per_res", *id_cols],
            list(outcome_cols),
            "outcome",
            "outcome_value",
        )
        .filter("avg_hrs_per_res IS NOT NULL AND outcome_value IS NOT NULL")
    )


def build_outcome_scatter(providers_df: DataFrame) -> DataFrame:
    """Build scatter points of hours per resident vs. each outcome, sized by ``avg_num_patients``."""
    return unpivot_outcomes(
        providers_df, SCATTER_OUTCOMES, "provider_id", "avg_num_patients"
    ).select(
        "outcome", "provider_id", "avg_hrs_per_res", "outcome_value", "avg_num_patients"
    )


def build_ownership_bars(providers_df: DataFrame) -> DataFrame:
    """Build one bar per ownership type. Providers are stacked, so hours per resident are summed."""
    totals_df = (
        providers_df.filter("avg_hrs_per_res IS NOT NULL")
        .groupBy("ownership_type")
        .agg(
            count("*").alias("providers"),
            F.sum("avg_hrs_per_res").alias("total_hrs_per_res"),
        )
    )
    return _rank_bars(totals_df, "ownership_type", "total_hrs_per_res")


def build_state_bars(states_df: DataFrame) -> DataFrame:
    """Build one bar per state, ranked by average hours per resident."""
    return _rank_bars(
        states_df.select("state", "avg_hrs_per_res"), "state", "avg_hrs_per_res"
    )


def get_top_n_providers(
    providers_df: DataFrame, metric: str, largest: bool = True, n: int = 10
) -> DataFrame:
    """Return the top or bottom ``n`` providers by a metric, excluding zero values."""
    projected_df = providers_df.select(
        "provider_id", "provider_name", metric, "avg_num_patients"
    )
    return top_n(projected_df, metric, "provider_id", n, largest)


def _rank_bars(bars_df: DataFrame, category_col: str, value_col: str) -> DataFrame:
    """Rank bars by descending value; the unpartitioned window has only one row per category."""
    window = Window.orderBy(desc(value_col), category_col)
    non_null_df = bars_df.filter(
        f"{category_col} IS NOT NULL AND {value_col} IS NOT NULL"
    )
    return non_null_df.withColumn("position", row_number().over(window))
