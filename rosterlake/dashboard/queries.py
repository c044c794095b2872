"""Dashboard queries that run against an export or a warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlake.dashboard import panels
from rosterlake.dashboard.page import build_page, summarise_page
from rosterlake.dashboard.selection import Selection, filter_days_by_selections
from rosterlake.inputs import Source, open_tables
from rosterlake.plans import gold

SELECTION_KEY = ("selection_id",)
DEFAULT_SELECTION = Selection(
    date(2024, 4, 15), date(2024, 6, 15), True, ("XA", "XB", "XC")
)


def dashboard_refresh(
    spark: SparkSession, source: Source, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return each dashboard panel's labels and values for a selection."""
    return summarise_page(
        build_page(open_tables(spark, source).provider_days(), selection)
    )


def dashboard_filter_options(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date bounds, states and providers available as filter options."""
    return panels.filter_options(*open_tables(spark, source).summaries())


def filtered_daily_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate daily metrics per saved selection; rolling averages use only the selected days."""
    return gold.agg_daily_metrics(_load_selected_days(spark, source), SELECTION_KEY)


def filtered_provider_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate provider metrics per saved selection."""
    return gold.agg_provider_metrics(_load_selected_days(spark, source), SELECTION_KEY)


def filtered_state_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate state metrics per saved selection."""
    return gold.agg_state_metrics(_load_selected_days(spark, source), SELECTION_KEY)


def dashboard_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Compute KPIs per saved selection, including selections that match no rows."""
    selections_df = (
        open_tables(spark, source).table("dashboard_selections").select(*SELECTION_KEY)
    )
    daily_df = gold.BY_DATE.of(_load_selected_days(spark, source), SELECTION_KEY)
    return panels.compute_kpis(
        daily_df.unionByName(selections_df, allowMissingColumns=True), SELECTION_KEY
    )


def daily_trend_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily occupancy and hours per resident, with rolling averages and axis ranges."""
    return panels.build_trend_lines(open_tables(spark, source).daily_metrics())


def weekday_box_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute box plot statistics of daily occupancy and hours per resident by day of the week."""
    return panels.compute_weekday_box_stats(open_tables(spark, source).daily_metrics())


def rating_box_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute box plot statistics of providers' capped hours per resident by quality rating."""
    return panels.compute_rating_box_stats(
        open_tables(spark, source).provider_metrics()
    )


def staffing_outcome_scatter(spark: SparkSession, source: Source) -> DataFrame:
    """Return each provider's hours per resident vs. complaints, readmissions and RN turnover."""
    return panels.build_outcome_scatter(open_tables(spark, source).provider_metrics())


def ownership_bar_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum providers' hours per resident by ownership type, ranked highest first."""
    return panels.build_ownership_bars(open_tables(spark, source).provider_metrics())


def state_bar_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank states by average hours per resident, highest first."""
    return panels.build_state_bars(open_tables(spark, source).state_metrics())


def top_providers_by_rn_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten providers with the most RN hours."""
    return panels.get_top_n_providers(
        open_tables(spark, source).provider_metrics(), "total_rn_hours"
    )


def top_providers_by_hours_per_resident(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Return the ten providers with the most RN hours per resident."""
    providers_df = open_tables(spark, source).provider_metrics()
    return panels.get_top_n_providers(providers_df, "avg_hrs_per_res")


def bottom_providers_by_hours_per_resident(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Return the ten providers with the fewest RN hours per resident, excluding zero values."""
    providers_df = open_tables(spark, source).provider_metrics()
    return panels.get_top_n_providers(providers_df, "avg_hrs_per_res", largest=False)


def _load_selected_days(spark: SparkSession, source: Source) -> DataFrame:
    tables = open_tables(spark, source)
    selections_df = tables.table("dashboard_selections")
    return filter_days_by_selections(
        tables.provider_days(), selections_df, tables.period
    )
