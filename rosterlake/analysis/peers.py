"""Staffing and outcome comparisons across providers, chains and states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    expr,
    grouping,
    grouping_id,
    percentile_approx,
    sqrt,
    trunc,
    var_pop,
    when,
)

from rosterlake.dashboard.panels import SCATTER_OUTCOMES, unpivot_outcomes
from rosterlake.functions.arithmetic import safe_divide
from rosterlake.functions.quartiles import ranked_quantile
from rosterlake.operators.joins import lookup_join
from rosterlake.operators.ranking import ntile_bucket, number_rows, rank_with_ties

# Round averages before ranking so that floating-point summation order cannot break ties.
RANKING_DECIMALS = 9
PERCENTILES = (5, 25, 50, 75, 95)
CLAIM_SCORE_COLUMNS = ("adjusted_score", "observed_score", "expected_score")
CHAIN_COLUMNS = ("affiliated_entity_id", "overall_rating", "fines_total_dollars")


def rank_providers_in_state(providers: DataFrame) -> DataFrame:
    """Rank providers by hours per resident within each state and compare to the state median."""
    hours = col("avg_hrs_per_res")
    provider_hours = providers.filter(hours.isNotNull()).select(
        "provider_id", "state", hours
    )
    numbered = number_rows(provider_hours, [hours.desc(), "provider_id"], ["state"])
    medians = numbered.groupBy("state").agg(
        ranked_quantile(hours, col("position"), col("group_size"), 0.5).alias(
            "state_median"
        )
    )
    ranked = rank_with_ties(
        numbered.withColumn("ranked_hours", F.round(hours, RANKING_DECIMALS)),
        ["state", "ranked_hours"],
    )
    return lookup_join(ranked, medians, ["state"]).select(
        *provider_hours.columns,
        col("group_size").alias("peers"),
        col("rank").alias("state_rank"),
        "state_median",
        safe_divide(hours, "state_median").alias("ratio_to_median"),
    )


def compute_outcome_correlations(providers: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and least squares fit of each outcome on hours per resident.

    Each outcome has one overall row and one row per state. The statistics are null for groups
    with fewer than three providers, or where either variable is constant.
    """
    x = col("avg_hrs_per_res")
    y = col("outcome_value")
    is_defined = (count("*") >= 3) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    slope = safe_divide(covar_pop(x, y), var_pop(x))
    correlation = safe_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return (
        unpivot_outcomes(providers, [*SCATTER_OUTCOMES, "qm_rating"], "state")
        .groupingSets([["outcome"], ["outcome", "state"]], "outcome", "state")
        .agg(
            when(grouping("state") == 1, "all").otherwise("state").alias("scope"),
            count("*").alias("n"),
            when(is_defined, correlation).alias("correlation"),
            when(is_defined, slope).alias("slope"),
            when(is_defined, avg(y) - slope * avg(x)).alias("intercept"),
        )
        .filter("scope = 'all' OR state IS NOT NULL")
        .select("outcome", "scope", "state", "n", "correlation", "slope", "intercept")
    )


def aggregate_claims_by_quintile(providers: DataFrame, claims: DataFrame) -> DataFrame:
    """Aggregate each claims measure by provider staffing quintile, where 1 is the least staffed."""
    provider_hours = providers.select("provider_id", "avg_hrs_per_res").dropna()
    order_by = [F.round("avg_hrs_per_res", RANKING_DECIMALS), "provider_id"]
    quintiles = number_rows(provider_hours, order_by).withColumn(
        "quintile", ntile_bucket(5)
    )
    observed = col("observed_score")
    expected = col("expected_score")
    return (
        claims.filter("measure_code IS NOT NULL")
        .join(quintiles, "provider_id")
        .groupBy("quintile", "measure_code")
        .agg(
            count("*").alias("providers"),
            avg("avg_hrs_per_res").alias("avg_hrs_per_res"),
            avg(observed).alias("avg_observed_score"),
            avg("adjusted_score").alias("avg_adjusted_score"),
            safe_divide(
                F.sum(when(expected.isNotNull(), observed)),
                F.sum(when(observed.isNotNull(), expected)),
            ).alias("observed_to_expected"),
        )
    )


def aggregate_by_occupancy_band(provider_days: DataFrame) -> DataFrame:
    """Aggregate RN staffing by ownership type and 10% occupancy band; band 10 is 100% or more."""
    band = expr("int(least(10L * num_patients DIV num_beds, 10))")
    return (
        provider_days.filter("num_patients > 0 AND num_beds > 0 AND rn_hrs IS NOT NULL")
        .groupBy("ownership_type", band.alias("band"))
        .agg(
            count("*").alias("provider_days"),
            count_distinct("provider_id").alias("providers"),
            *_staffing_aggregates(),
        )
    )


def chain_scorecard(providers: DataFrame, provider_days: DataFrame) -> DataFrame:
    """Aggregate size, ratings, fines and staffing for each chain in ``providers``.

    Daily rows are pre-aggregated by provider to avoid double-counting beds and fines in the join.
    """
    staffing = provider_days.groupBy("provider_id").agg(
        F.sum("rn_hrs").alias("rn_hrs"), F.sum("num_patients").alias("num_patients")
    )
    resident_days, rn_hours, hrs_per_res = _staffing_aggregates()
    return (
        providers.filter("provider_id IS NOT NULL AND affiliated_entity_id IS NOT NULL")
        .join(staffing, "provider_id", "left")
        .groupBy("affiliated_entity_id")
        .agg(
            count("*").alias("providers"),
            count_distinct("provider_state").alias("states"),
            F.sum("num_certified_beds").alias("beds"),
            F.sum("fines_total_dollars").alias("fines_total_dollars"),
            avg("overall_rating").alias("avg_overall_rating"),
            avg("rn_turnover").alias("avg_rn_turnover"),
            rn_hours,
            resident_days,
            hrs_per_res,
        )
    )


def build_state_ownership_month_cube(provider_days: DataFrame) -> DataFrame:
    """Build a cube of staffing totals over state, ownership type and month.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for state, 2 for ownership type and 1 for
    month. Pre-aggregating to provider months reduces the cube's input by a factor of about 30.
    """
    dimensions = ["state", "ownership_type", "month"]
    provider_months = (
        provider_days.withColumn("month", trunc("date", "month"))
        .groupBy("provider_id", *dimensions)
        .agg(
            count("*").alias("days"),
            count("occupancy_rate").alias("days_with_occupancy"),
            *(
                F.sum(name).alias(name)
                for name in ("num_patients", "rn_hrs", "occupancy_rate")
            ),
        )
    )
    totals = provider_months.cube(*dimensions).agg(
        grouping_id().cast("int").alias("level"),
        count_distinct("provider_id").alias("providers"),
        F.sum("days").alias("provider_days"),
        *_staffing_aggregates(),
        safe_divide(F.sum("occupancy_rate"), F.sum("days_with_occupancy")).alias(
            "avg_occupancy_rate"
        ),
    )
    return totals.select("level", *totals.drop("level").columns)


def estimate_hours_quantiles_by_state(
    provider_days: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles of hours per resident by state, to within ``rank_error``.

    The minimum and maximum are exact. Each task builds a small quantile sketch, which avoids
    collecting or sorting a state's values.
    """
    hours = col("hrs_per_res")
    fractions = [percent / 100 for percent in PERCENTILES]
    return (
        provider_days.filter(hours.isNotNull())
        .groupBy("state")
        .agg(
            count("*").alias("n"),
            F.min(hours).alias("min_value"),
            percentile_approx(hours, fractions, round(1 / rank_error)).alias(
                "estimates"
            ),
            F.max(hours).alias("max_value"),
        )
        .selectExpr(
            "state",
            "n",
            "min_value",
            *(
                f"estimates[{index}] AS p{percent:02d}"
                for index, percent in enumerate(PERCENTILES)
            ),
            "max_value",
        )
    )


def _staffing_aggregates() -> list[Column]:
    return [
        F.sum("num_patients").alias("resident_days"),
        F.sum("rn_hrs").alias("rn_hours"),
        safe_divide(F.sum("rn_hrs"), F.sum("num_patients")).alias("hrs_per_res"),
    ]
