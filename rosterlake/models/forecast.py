"""Forecasts of each provider's daily RN hours.

Forecasts use medians, so they are robust to outliers such as a 10x typo or a zero-hour day. Each
provider has at most one value per calendar day, which bounds the size of every collected array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    weekday,
    when,
)

from rosterlake.functions.arithmetic import safe_divide
from rosterlake.functions.quartiles import array_quantile
from rosterlake.sources.dates import Period

# Number of most recent reported days used to estimate the forecast level.
LEVEL_DAYS = 21


def forecast_rn_hours(provider_days: DataFrame, horizon: Period) -> DataFrame:
    """Forecast each provider's hours for every day of ``horizon`` from the days before it.

    The forecast is the provider's weekday or weekend median, scaled by the median ratio of its
    recent hours to those medians. The output also includes the historical mean as
    ``baseline_hours``, and ``actual_hours`` where available.
    """
    is_history = col("date") < horizon.start
    series_df = (
        provider_days.filter(col("rn_hrs").isNotNull() & (col("date") <= horizon.end))
        .groupBy("provider_id")
        .agg(
            avg(when(is_history, col("rn_hrs"))).alias("baseline_hours"),
            sort_array(
                collect_list(when(is_history, struct("date", "is_weekday", "rn_hrs"))),
                asc=False,
            ).alias("history"),
            map_from_entries(
                collect_list(when(~is_history, struct("date", "rn_hrs")))
            ).alias("actual"),
        )
        .filter("baseline_hours IS NOT NULL")
    )
    recent_ratios = transform(
        F.slice("history", 1, LEVEL_DAYS),
        lambda day: safe_divide(day.rn_hrs, _baseline_hours(day.is_weekday)),
    )
    level = coalesce(array_quantile(col("relative"), 0.5), lit(1.0))
    forecast = greatest(col("level") * _baseline_hours(weekday("date") < 5), lit(0.0))
    return (
        _with_baseline_hours(series_df)
        .withColumn("relative", sort_array(array_compact(recent_ratios)))
        .withColumn("level", level)
        .withColumn("date", explode(sequence(lit(horizon.start), lit(horizon.end))))
        .select(
            "provider_id",
            "date",
            "baseline_hours",
            try_element_at("actual", "date").alias("actual_hours"),
            forecast.alias("forecast_hours"),
        )
    )


def _with_baseline_hours(series_df: DataFrame) -> DataFrame:
    """Add median weekday and weekend hours from ``history``, each falling back to the other."""
    history_by_day_type = {
        "weekday": F.filter("history", lambda day: day.is_weekday),
        "weekend": F.filter("history", lambda day: ~day.is_weekday),
    }
    weekday_median, weekend_median = (
        array_quantile(col(day_type), 0.5) for day_type in history_by_day_type
    )
    return series_df.withColumns(
        {
            day_type: sort_array(days.rn_hrs)
            for day_type, days in history_by_day_type.items()
        }
    ).withColumns(
        {
            "usual_weekday": coalesce(weekday_median, weekend_median),
            "usual_weekend": coalesce(weekend_median, weekday_median),
        }
    )


def _baseline_hours(is_weekday: Column) -> Column:
    return when(is_weekday, col("usual_weekday")).otherwise(col("usual_weekend"))
