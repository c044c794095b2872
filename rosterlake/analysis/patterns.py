"""Provider staffing patterns: role mix, weekend staffing, RN coverage gaps and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    sort_array,
    struct,
    trunc,
    when,
)

from rosterlake.datasets import RN_HOURS_COLUMNS, ROLE_HOURS_COLUMNS
from rosterlake.functions.arithmetic import safe_divide
from rosterlake.functions.quartiles import QUARTILES, array_quantile, outlier_direction
from rosterlake.operators.timeseries import consecutive_run_id, trailing_window_sql
from rosterlake.plans.gold import rolling_averages_sql

HOURS_COLUMNS = ("total_hours", "employee_hours", "contractor_hours")
OCCUPIED_DAY_FILTER = (
    "provider_id IS NOT NULL AND work_date IS NOT NULL AND num_patients > 0"
)


def unpivot_hours_by_role(staffing: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot clean staffing rows by ``role`` into total, employee and contractor hours."""
    stack_args = ", ".join(
        f"'{role}', {', '.join(columns)}"
        for role, columns in ROLE_HOURS_COLUMNS.items()
    )
    stack_expr = f"stack({len(ROLE_HOURS_COLUMNS)}, {stack_args}) AS (role, {', '.join(HOURS_COLUMNS)})"
    return staffing.selectExpr(*id_columns, stack_expr)


def compute_staffing_mix_by_role(staffing: DataFrame) -> DataFrame:
    """Compute hours per resident and contractor share by state, month and role."""
    occupied_days = staffing.filter(OCCUPIED_DAY_FILTER).withColumn(
        "month", trunc("work_date", "month")
    )
    return (
        unpivot_hours_by_role(occupied_days, "provider_state", "month", "num_patients")
        .dropna(subset=HOURS_COLUMNS)
        .groupBy("provider_state", "month", "role")
        .agg(
            *(F.sum(column).alias(column) for column in HOURS_COLUMNS),
            F.sum("num_patients").alias("resident_days"),
        )
        .withColumn("hrs_per_res", safe_divide("total_hours", "resident_days"))
        .withColumn("contractor_share", safe_divide("contractor_hours", "total_hours"))
    )


def compute_provider_rolling_metrics(provider_days: DataFrame) -> DataFrame:
    """Compute seven-row rolling averages per provider, with each window frame's size and start."""
    window_sql = trailing_window_sql("date", ["provider_id"])
    return provider_days.selectExpr(
        "provider_id",
        "date",
        "occupancy_rate",
        "hrs_per_res",
        f"int(count(*) OVER {window_sql}) AS frame_rows",
        f"min(date) OVER {window_sql} AS frame_start",
        *rolling_averages_sql(["provider_id"]),
    )


def compare_weekend_staffing(provider_days: DataFrame) -> DataFrame:
    """Compare each provider's RN hours per resident on weekends and weekdays."""
    day_filters = {"weekday": col("is_weekday"), "weekend": ~col("is_weekday")}
    return (
        provider_days.filter("num_patients > 0 AND rn_hrs IS NOT NULL")
        .groupBy("provider_id", "state")
        .agg(
            *(
                count_if(condition).alias(f"{day_type}_days")
                for day_type, condition in day_filters.items()
            ),
            *(
                safe_divide(
                    F.sum(when(condition, col("rn_hrs"))),
                    F.sum(when(condition, col("num_patients"))),
                ).alias(f"{day_type}_hrs_per_res")
                for day_type, condition in day_filters.items()
            ),
        )
        .withColumn(
            "weekend_ratio", safe_divide("weekend_hrs_per_res", "weekday_hrs_per_res")
        )
    )


def no_rn_streaks(staffing: DataFrame) -> DataFrame:
    """Find runs of consecutive days with residents and exactly zero hours in every RN role."""
    no_rn_filter = " AND ".join(f"{column} = 0" for column in RN_HOURS_COLUMNS)
    return (
        staffing.filter(f"{OCCUPIED_DAY_FILTER} AND {no_rn_filter}")
        .withColumn("run", consecutive_run_id("work_date", ["provider_id"]))
        .groupBy("provider_id", "run")
        .agg(
            F.min("work_date").alias("streak_start"),
            F.max("work_date").alias("streak_end"),
            count("*").cast("int").alias("streak_days"),
            F.sum("num_patients").alias("resident_days"),
        )
        .drop("run")
    )


def find_outlier_days(provider_days: DataFrame) -> DataFrame:
    """Find days whose hours per resident fall outside the provider's IQR fences.

    Weekdays and weekends are evaluated separately. Each collected group has at most one row per
    calendar day.
    """
    groups = (
        provider_days.filter("hrs_per_res IS NOT NULL")
        .groupBy("provider_id", "is_weekday")
        .agg(sort_array(collect_list(struct("hrs_per_res", "date"))).alias("days"))
    )
    sorted_hours = col("days.hrs_per_res")
    direction = outlier_direction(col("hrs_per_res"), col("q1"), col("q3"))
    return (
        groups.withColumns(
            {
                name: array_quantile(sorted_hours, QUARTILES[name])
                for name in ("q1", "q3")
            }
        )
        .select("*", inline("days"))
        .select("provider_id", "date", "is_weekday", "hrs_per_res", "q1", "q3")
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
    )
