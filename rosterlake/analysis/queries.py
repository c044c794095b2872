"""Analysis queries that run against an export or a warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlake.analysis import history, ownership, patterns, peers, standards
from rosterlake.datasets import RN_HOURS_COLUMNS, CLAIMS, PROVIDERS, STAFFING
from rosterlake.inputs import Source, open_tables
from rosterlake.plans.gold import PROVIDER_COLUMNS


def provider_rank_in_state(spark: SparkSession, source: Source) -> DataFrame:
    """Rank providers by RN hours per resident within each state and compare to the median."""
    return peers.rank_providers_in_state(open_tables(spark, source).provider_metrics())


def staffing_outcome_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlation between RN staffing and each outcome, overall and by state."""
    return peers.compute_outcome_correlations(
        open_tables(spark, source).provider_metrics()
    )


def claims_by_staffing_quintile(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate claims measures by provider staffing quintile, where 1 is the least staffed."""
    tables = open_tables(spark, source)
    claims = tables.clean(CLAIMS, peers.CLAIM_SCORE_COLUMNS)
    return peers.aggregate_claims_by_quintile(tables.provider_metrics(), claims)


def staffing_by_occupancy_band(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate RN staffing by occupancy band and ownership type."""
    return peers.aggregate_by_occupancy_band(open_tables(spark, source).provider_days())


def chain_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate size, staffing, ratings and fines for each chain."""
    tables = open_tables(spark, source)
    providers = tables.clean(PROVIDERS, [*PROVIDER_COLUMNS, *peers.CHAIN_COLUMNS])
    return peers.chain_scorecard(providers, tables.provider_days())


def state_ownership_month_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute staffing totals by state, ownership type and month, with all subtotals."""
    return peers.build_state_ownership_month_cube(
        open_tables(spark, source).provider_days()
    )


def staffing_mix_by_role(spark: SparkSession, source: Source) -> DataFrame:
    """Compute hours per resident and contractor share for each nursing role, by state and month."""
    return patterns.compute_staffing_mix_by_role(
        open_tables(spark, source).clean(STAFFING)
    )


def minimum_staffing_shortfalls(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how often and how far each provider fell below minimum RN, aide and total hours."""
    return standards.compute_staffing_shortfalls(
        open_tables(spark, source).clean(STAFFING)
    )


def provider_rolling_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute rolling averages of occupancy and hours per resident for each provider."""
    return patterns.compute_provider_rolling_metrics(
        open_tables(spark, source).provider_days()
    )


def weekend_staffing_drop(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each provider's RN hours per resident on weekends and weekdays."""
    return patterns.compare_weekend_staffing(open_tables(spark, source).provider_days())


def no_rn_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs of consecutive days on which a facility had residents but no registered nurse."""
    staffing = open_tables(spark, source).clean(
        STAFFING, ["num_patients", *RN_HOURS_COLUMNS]
    )
    return patterns.no_rn_streaks(staffing)


def staffing_outlier_days(spark: SparkSession, source: Source) -> DataFrame:
    """Find days whose RN hours per resident are outliers for that provider."""
    return patterns.find_outlier_days(open_tables(spark, source).provider_days())


def staffing_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Find restatements that changed a provider day's resident count or RN hours."""
    return history.find_restatements(open_tables(spark, source).bronze(STAFFING))


def staffing_arrival_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Compute data arrival lag and cumulative completeness for each work week."""
    return history.compute_arrival_lag(open_tables(spark, source).bronze(STAFFING))


def provider_attribute_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of each provider's ownership, chain, beds and quality rating."""
    return history.build_attribute_history(open_tables(spark, source).bronze(PROVIDERS))


def point_in_time_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily occupancy, with bed count and ownership type as of the work date."""
    tables = open_tables(spark, source)
    staffing = tables.clean(STAFFING, ["num_patients"])
    return history.compute_point_in_time_occupancy(staffing, tables.bronze(PROVIDERS))


def gold_revision_impact(
    spark: SparkSession, source: Source, cutoff: date = date(2024, 6, 3)
) -> DataFrame:
    """Compare the daily report as of ``cutoff`` with the current version."""
    tables = open_tables(spark, source)
    return history.compute_revision_impact(
        tables.as_of(cutoff).provider_days(), tables.provider_days()
    )


def operator_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group facilities linked directly or transitively by a chain or legal owner."""
    return ownership.find_operator_groups(open_tables(spark, source).bronze(PROVIDERS))


def approx_hours_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quartiles and tail percentiles of provider-day RN hours per resident, by state."""
    return peers.estimate_hours_quantiles_by_state(
        open_tables(spark, source).provider_days()
    )
