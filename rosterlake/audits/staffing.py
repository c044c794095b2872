"""Staffing data audits: internal consistency, provider reconciliation and gold coverage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    expr,
    forall,
    lag,
    least,
    lit,
    when,
)

from rosterlake.analysis.patterns import HOURS_COLUMNS, unpivot_hours_by_role
from rosterlake.datasets import RN_HOURS_COLUMNS, STAFFING
from rosterlake.functions.arithmetic import zero_if_null, safe_divide
from rosterlake.functions.text import match_key
from rosterlake.operators.joins import lookup_join
from rosterlake.plans.gold import READMISSION_MEASURE
from rosterlake.sources.dates import DEFAULT_PERIOD, Period
from rosterlake.storage import materialize

# Hours are reported to two decimal places; tolerate a difference of 0.01.
HOURS_TOLERANCE = 0.015
IDENTITY_COLUMNS = ("provider_name", "provider_city", "provider_state")


def audit_gold_coverage(
    staffing_df: DataFrame,
    providers_df: DataFrame,
    claims_df: DataFrame,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Aggregate cleaned staffing rows by state and first reason for exclusion from gold, if any.

    The ``outcome`` is 'null_key', 'no_provider', 'no_claim', 'outside_calendar' or 'kept'.
    """
    in_period = col("work_date").between(period.start, period.end).alias("in_period")
    provider_totals_df = staffing_df.groupBy(
        "provider_id", "provider_state", in_period
    ).agg(count("*").alias("days"), F.sum("hrs_registered_nurses").alias("hours"))
    registered_df = providers_df.selectExpr("provider_id", "true AS registered")
    readmissions_df = claims_df.filter(
        col("measure_code") == READMISSION_MEASURE
    ).selectExpr("provider_id", "true AS measured")
    outcome_sql = """
        CASE WHEN provider_id IS NULL OR in_period IS NULL THEN 'null_key'
             WHEN registered IS NULL THEN 'no_provider'
             WHEN measured IS NULL THEN 'no_claim'
             WHEN NOT in_period THEN 'outside_calendar'
             ELSE 'kept' END AS outcome
    """
    return (
        provider_totals_df.join(registered_df, "provider_id", "left")
        .join(readmissions_df, "provider_id", "left")
        .groupBy(expr(outcome_sql), "provider_state")
        .agg(
            F.sum("days").alias("row_count"),
            count_distinct("provider_id").alias("providers"),
            F.sum("hours").alias("rn_hours"),
        )
    )


def find_hours_breakdown_errors(staffing_df: DataFrame) -> DataFrame:
    """Find invalid hours per provider day and role: 'missing', 'negative' or a sum 'mismatch'."""
    total_hrs, employee_hrs, contractor_hrs = map(col, HOURS_COLUMNS)
    error_type = (
        when(
            total_hrs.isNull() | employee_hrs.isNull() | contractor_hrs.isNull(),
            "missing",
        )
        .when(least(total_hrs, employee_hrs, contractor_hrs) < 0, "negative")
        .when(
            F.abs(total_hrs - (employee_hrs + contractor_hrs)) > HOURS_TOLERANCE,
            "mismatch",
        )
    )
    return (
        unpivot_hours_by_role(staffing_df, *STAFFING.key)
        .select(*STAFFING.key, "role", error_type.alias("problem"), *HOURS_COLUMNS)
        .filter("problem IS NOT NULL")
    )


def reporting_gaps(
    staffing_df: DataFrame, providers_df: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find date ranges within the period in which a registered provider reported no data.

    Gaps are detected between consecutive reported dates. Each registered provider gets a sentinel
    row the day after the period ends, which avoids cross joining providers with the calendar.
    """
    day_before = period.start - timedelta(days=1)
    day_after = period.end + timedelta(days=1)
    reported_df = staffing_df.filter(col("work_date").between(period.start, period.end))
    sentinel_df = providers_df.select("provider_id", lit(day_after).alias("work_date"))
    window = Window.partitionBy("provider_id")
    prev_date = coalesce(
        lag("work_date").over(window.orderBy("work_date")), lit(day_before)
    )
    return (
        reported_df.select(*STAFFING.key)
        .unionByName(sentinel_df)
        .dropna()
        .select(
            "provider_id",
            date_add(prev_date, 1).alias("gap_start"),
            date_sub("work_date", 1).alias("gap_end"),
            (F.max("work_date").over(window) == day_after).alias("registered"),
        )
        .filter("registered AND gap_start <= gap_end")
        .selectExpr(
            "provider_id",
            "gap_start",
            "gap_end",
            "datediff(gap_end, gap_start) + 1 AS gap_days",
        )
    )


def reconcile_reported_hours(
    staffing_df: DataFrame, providers_df: DataFrame
) -> DataFrame:
    """Compare RN hours per resident day between daily staffing data and the provider dimension."""
    computed_hours_df = (
        staffing_df.withColumn("rn_hours", expr(" + ".join(RN_HOURS_COLUMNS)))
        .filter("num_patients > 0 AND rn_hours IS NOT NULL")
        .groupBy("provider_id")
        .agg(
            count("*").alias("usable_days"),
            safe_divide(F.sum("rn_hours"), F.sum("num_patients")).alias(
                "daily_rn_hrs_resday"
            ),
        )
    )
    return (
        providers_df.dropna(subset="provider_id")
        .join(computed_hours_df, "provider_id", "left")
        .select(
            "provider_id",
            zero_if_null("usable_days").alias("usable_days"),
            "daily_rn_hrs_resday",
            "reported_rn_hrs_resday",
            safe_divide("reported_rn_hrs_resday", "daily_rn_hrs_resday").alias(
                "reported_to_daily"
            ),
        )
    )


def suggest_provider_matches(
    raw_staffing_df: DataFrame, providers_df: DataFrame
) -> DataFrame:
    """Suggest a registered provider for each submitter with a malformed, unknown or missing ID.

    The ``method`` is 'id' if exactly one provider matches on ID, ignoring padding, case and leading
    zeros, else 'name' if exactly one matches on name, city and state, else 'none'. Ambiguous
    join keys are dropped from the lookup first, so each submitter has at most one candidate.
    """
    raw_identity_cols = ["provnum", "provname", "city", "state"]
    providers_df = materialize(providers_df.select("provider_id", *IDENTITY_COLUMNS))
    unmatched_df = (
        raw_staffing_df.groupBy(*raw_identity_cols)
        .count()
        .join(providers_df.selectExpr("provider_id AS provnum"), "provnum", "anti")
        .withColumns(_match_keys(*raw_identity_cols))
    )
    for method, join_key in _match_keys("provider_id", *IDENTITY_COLUMNS).items():
        lookup_df = (
            providers_df.dropna(subset="provider_id")
            .groupBy(join_key.alias(method))
            .agg(when(count("*") == 1, F.min("provider_id")).alias(f"by_{method}"))
            .dropna()
        )
        unmatched_df = lookup_join(unmatched_df, lookup_df, [method], "left")
    return unmatched_df.selectExpr(
        *raw_identity_cols,
        "count AS row_count",
        "nvl2(by_id, 'id', nvl2(by_name, 'name', 'none')) AS method",
        "coalesce(by_id, by_name) AS matched_provider_id",
    )


def _match_keys(
    id_col: str, name_col: str, city_col: str, state_col: str
) -> dict[str, Column]:
    """Build normalised ID and name/city/state join keys; a key is null if any part is blank."""
    key_parts = array(*map(match_key, (name_col, city_col, state_col)))
    return {
        "id": match_key(id_col, leading="0"),
        "name": when(forall(key_parts, lambda part: part.isNotNull()), key_parts),
    }
