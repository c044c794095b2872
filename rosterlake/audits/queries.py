"""Data quality audit queries that run against an export or a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rosterlake.audits import bronze, files, staffing
from rosterlake.datasets import (
    RN_HOURS_COLUMNS,
    CLAIMS,
    DATASETS,
    PROVIDERS,
    STAFFING,
    Dataset,
)
from rosterlake.inputs import Source, Tables, open_tables
from rosterlake.operators.reshape import union_labelled
from rosterlake.sources.drive import DEFAULT_WATCHED_FOLDER


def landing_file_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each landed file's header and records against its dataset's schema."""
    return files.validate_landed_files(open_tables(spark, source).landed())


def landing_load_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Report which landed batches are missing or stale in bronze."""
    tables = open_tables(spark, source)
    bronze_dfs = {dataset: tables.bronze(dataset) for dataset in DATASETS}
    return files.compute_load_backlog(tables.landed(), bronze_dfs)


def ingest_path_clashes(
    spark: SparkSession, source: Source, folder_id: str = DEFAULT_WATCHED_FOLDER
) -> DataFrame:
    """Find watched CSV files that are never ingested because a newer file has the same name."""
    return files.find_path_collisions(
        open_tables(spark, source).table("drive_files"), folder_id
    )


def nested_folder_files(
    spark: SparkSession, source: Source, folder_id: str = DEFAULT_WATCHED_FOLDER
) -> DataFrame:
    """Recursively list CSV files under the watched folder, including those ingestion skips."""
    return files.find_nested_csv_files(
        open_tables(spark, source).table("drive_files"), folder_id
    )


def type_conversion_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report the values in each typed column that cleaning silently casts to null."""
    return _audit_tables(open_tables(spark, source), bronze.conversion_losses)


def duplicate_version_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report which bronze rows cleaning retains or drops, and why, per table and batch."""
    return _audit_tables(open_tables(spark, source), bronze.dropped_versions)


def approx_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile nulls, lengths and approximate distinct counts for each bronze string column."""
    return _audit_tables(
        open_tables(spark, source),
        lambda raw_df, dataset: bronze.profile_columns(raw_df, dataset.raw_names),
    )


def approx_key_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct providers and provider days, per batch and cumulatively."""
    return bronze.estimate_key_growth(open_tables(spark, source).bronze(STAFFING))


def gold_coverage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report which staffing rows are excluded from the gold tables, and why."""
    tables = open_tables(spark, source)
    staffing_df = tables.clean(STAFFING, ["provider_state", "hrs_registered_nurses"])
    providers_df = tables.clean(PROVIDERS, [])
    claims_df = tables.clean(CLAIMS, [])
    return staffing.audit_gold_coverage(
        staffing_df, providers_df, claims_df, tables.period
    )


def hours_split_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Find provider days where a role's hours are missing, negative or do not sum to the total."""
    return staffing.find_hours_breakdown_errors(
        open_tables(spark, source).clean(STAFFING)
    )


def reporting_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find date ranges in which a registered provider reported no staffing data."""
    tables = open_tables(spark, source)
    staffing_df = tables.staffing_in_period([])
    return staffing.reporting_gaps(
        staffing_df, tables.clean(PROVIDERS, []), tables.period
    )


def reported_vs_daily_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile providers' reported RN hours per resident day with the period's daily data."""
    tables = open_tables(spark, source)
    staffing_df = tables.staffing_in_period(["num_patients", *RN_HOURS_COLUMNS])
    providers_df = tables.clean(PROVIDERS, ["reported_rn_hrs_resday"])
    return staffing.reconcile_reported_hours(staffing_df, providers_df)


def unmatched_provider_linkage(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a registered provider for staffing rows with an unmatched provider ID."""
    tables = open_tables(spark, source)
    providers_df = tables.clean(PROVIDERS, staffing.IDENTITY_COLUMNS)
    return staffing.suggest_provider_matches(tables.bronze(STAFFING), providers_df)


def _audit_tables(
    tables: Tables, audit: Callable[[DataFrame, Dataset], DataFrame]
) -> DataFrame:
    results = {
        dataset.bronze_table: audit(tables.bronze(dataset), dataset)
        for dataset in DATASETS
    }
    return union_labelled("table_name", results)
