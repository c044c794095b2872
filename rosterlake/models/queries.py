"""Entry points that fit the models on an export or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlake.datasets import PROVIDERS, STAFFING
from rosterlake.inputs import Source, open_tables
from rosterlake.models.forecast import forecast_rn_hours
from rosterlake.models.peer_groups import (
    PROFILE_HOURS,
    cluster_profiles,
    build_role_profiles,
)
from rosterlake.models.rating_risk import score_low_rating_risk
from rosterlake.models.regression import fit_least_squares
from rosterlake.models.shifts import detect_level_shifts
from rosterlake.models.trend import fit_adjusted_trend

READMISSION_PREDICTORS = (
    "avg_hrs_per_res",
    "avg_occupancy_rate",
    "rn_turnover",
    "num_beds",
)


def adjusted_daily_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily RN hours per resident, raw and adjusted for the mix of reporting providers."""
    tables = open_tables(spark, source)
    return fit_adjusted_trend(tables.provider_days(), tables.period)


def staffing_profile_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster providers into five peer groups with a similar mix of nursing roles."""
    tables = open_tables(spark, source)
    staffing = tables.clean(STAFFING, ["num_patients", *PROFILE_HOURS])
    return cluster_profiles(build_role_profiles(staffing, tables.clean(PROVIDERS, [])))


def readmission_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Regress readmission rate on RN staffing, controlling for occupancy, turnover and size."""
    providers = open_tables(spark, source).provider_metrics()
    return fit_least_squares(providers, "readmission_rate", READMISSION_PREDICTORS)


def low_rating_risk_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each provider's probability of a low quality rating, including unrated providers."""
    return score_low_rating_risk(open_tables(spark, source).provider_metrics())


def rn_hours_forecast(spark: SparkSession, source: Source, days: int = 14) -> DataFrame:
    """Return forecast, baseline and actual RN hours per provider for the period's last ``days``."""
    tables = open_tables(spark, source)
    return forecast_rn_hours(tables.provider_days(), tables.period.last(days))


def staffing_level_shifts(spark: SparkSession, source: Source) -> DataFrame:
    """Detect the dates of sustained level shifts in each provider's RN hours."""
    return detect_level_shifts(
        open_tables(spark, source).clean(STAFFING, ["hrs_registered_nurses"])
    )
