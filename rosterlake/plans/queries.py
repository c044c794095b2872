"""Queries for the silver and gold tables, computed from an export or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlake.datasets import CLAIMS, PROVIDERS, STAFFING
from rosterlake.inputs import Source, open_tables


def clean_staffing_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest typed staffing record for each provider and work date."""
    return open_tables(spark, source).clean(STAFFING)


def clean_providers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest typed record for each provider."""
    return open_tables(spark, source).clean(PROVIDERS)


def clean_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest typed score for each provider and quality measure."""
    return open_tables(spark, source).clean(CLAIMS)


def daily_provider_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return provider-day rows with provider attributes, hours per resident and occupancy."""
    return open_tables(spark, source).provider_days()


def agg_daily_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily residents, RN hours, occupancy and seven-row rolling averages, in date order."""
    return open_tables(spark, source).daily_metrics().orderBy("date")


def agg_provider_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return staffing, occupancy and quality metrics by provider."""
    return open_tables(spark, source).provider_metrics()


def agg_state_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return staffing, occupancy and quality averages by state."""
    return open_tables(spark, source).state_metrics()
