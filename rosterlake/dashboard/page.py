"""Build the full dashboard page for a filter selection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rosterlake.dashboard import panels
from rosterlake.dashboard.selection import Selection
from rosterlake.operators.reshape import union_labelled
from rosterlake.plans import gold

# The (label, value) columns used for each panel in the page summary.
_LABEL_VALUE_COLUMNS = {
    "dashboard_kpis": ("figure", "value"),
    "daily_trend_lines": ("date", "rolling_value"),
    "weekday_box_stats": ("day_of_week_name", "median"),
    "rating_box_stats": ("qm_rating", "median"),
    "staffing_outcome_scatter": ("outcome", "count"),
    "ownership_bar_totals": ("ownership_type", "total_hrs_per_res"),
    "state_bar_ranking": ("state", "avg_hrs_per_res"),
    "top_providers_by_rn_hours": ("provider_id", "total_rn_hours"),
    "top_providers_by_hours_per_resident": ("provider_id", "avg_hrs_per_res"),
    "bottom_providers_by_hours_per_resident": ("provider_id", "avg_hrs_per_res"),
}


def build_page(
    provider_days_df: DataFrame, selection: Selection
) -> dict[str, DataFrame]:
    """Build the full dataset for every panel, keyed by panel name.

    The selected rows are read once, so panels stay consistent even if gold is rebuilt concurrently.
    """
    return _build_charts(*gold.build_aggregates(selection.apply(provider_days_df)))


def build_default_page(aggregates: gold.GoldAggregates) -> dict[str, DataFrame]:
    """Build the unfiltered page, including 'filter_options', without reading provider days."""
    return {
        **_build_charts(*aggregates),
        "filter_options": panels.filter_options(*aggregates),
    }


def _build_charts(
    daily_df: DataFrame, providers_df: DataFrame, states_df: DataFrame
) -> dict[str, DataFrame]:
    return {
        "dashboard_kpis": panels.compute_kpis(daily_df),
        "daily_trend_lines": panels.build_trend_lines(daily_df),
        "weekday_box_stats": panels.compute_weekday_box_stats(daily_df),
        "rating_box_stats": panels.compute_rating_box_stats(providers_df),
        "staffing_outcome_scatter": panels.build_outcome_scatter(providers_df),
        "ownership_bar_totals": panels.build_ownership_bars(providers_df),
        "state_bar_ranking": panels.build_state_bars(states_df),
        "top_providers_by_rn_hours": panels.get_top_n_providers(
            providers_df, "total_rn_hours"
        ),
        "top_providers_by_hours_per_resident": panels.get_top_n_providers(
            providers_df, "avg_hrs_per_res"
        ),
        "bottom_providers_by_hours_per_resident": panels.get_top_n_providers(
            providers_df, "avg_hrs_per_res", largest=False
        ),
    }


def summarise_page(page: Mapping[str, DataFrame]) -> DataFrame:
    """Flatten the page into ``panel``, ``label`` and ``value`` rows for display or comparison."""
    kpis_df = page["dashboard_kpis"]
    kpi_values_df = kpis_df.select(
        [col(name).cast("double") for name in kpis_df.columns]
    )
    is_hours_metric = col("metric") == "hrs_per_res"
    panel_dfs = {
        **page,
        "dashboard_kpis": kpi_values_df.unpivot([], kpis_df.columns, "figure", "value"),
        "daily_trend_lines": page["daily_trend_lines"].filter(is_hours_metric),
        "weekday_box_stats": page["weekday_box_stats"].filter(is_hours_metric),
        "staffing_outcome_scatter": page["staffing_outcome_scatter"]
        .groupBy("outcome")
        .count(),
    }
    summary_df = union_labelled(
        "panel",
        {
            panel: panel_dfs[panel].selectExpr(
                f"string({label}) AS label", f"double({value}) AS value"
            )
            for panel, (label, value) in _LABEL_VALUE_COLUMNS.items()
        },
    )
    if "filter_options" not in page:
        return summary_df
    return summary_df.union(
        page["filter_options"].selectExpr("kind", "value", "double(position)")
    )
