"""DuckDB reference queries for conversion losses and dropped versions in all bronze tables."""

from __future__ import annotations

from rosterlake.crosscheck import build_reference_sql
from rosterlake.datasets import CLAIMS, DATASETS, PROVIDERS, STAFFING, Dataset, Field
from rosterlake.functions.conversions import TEXT
from rosterlake.plans.silver_sql import CONVERSION_SQL


def _conversion_losses_sql(dataset: Dataset, field: Field) -> str:
    return f"""
        SELECT
            '{dataset.bronze_table}' AS table_name,
            '{field.raw_name}' AS column_name,
            '{field.conversion.sql_type}' AS target_type,
            coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_count,
            coalesce(sum(n) FILTER (text IS NOT NULL AND value IS NULL), 0)::BIGINT AS failed_count,
            coalesce(sum(n) FILTER (value IS NOT NULL), 0)::BIGINT AS converted_count,
            first(text ORDER BY n DESC, text)
                FILTER (text IS NOT NULL AND value IS NULL) AS top_failed_text
        FROM (
            SELECT *, {CONVERSION_SQL[field.conversion].replace("$text", "text")} AS value
            FROM (
                SELECT {field.raw_name} AS text, count(*) AS n
                FROM {dataset.bronze_table} GROUP BY ALL
            )
        )"""


def _versions(dataset: Dataset, typed_table: str, clean_table: str) -> str:
    join_condition = " AND ".join(
        f"seen.{key} IS NOT DISTINCT FROM best.{key}" for key in dataset.key
    )
    return f"""-- uses: {typed_table}, {clean_table}
        SELECT
            '{dataset.bronze_table}' AS table_name,
            seen.ingest_date,
            sum(copies)::BIGINT AS row_count,
            row_count - count(*) AS repeats,
            count(DISTINCT best.place) FILTER (same_load) AS winners,
            count(*) FILTER (same_load) - winners AS conflicts,
            count(*) FILTER (NOT same_load) AS superseded
        FROM (SELECT *, count(*) AS copies FROM {typed_table} GROUP BY ALL) seen
        JOIN (SELECT *, row_number() OVER () AS place FROM {clean_table}) best ON {join_condition},
        LATERAL (
            SELECT seen.loaded_at = best.loaded_at AND seen.ingest_date = best.ingest_date
        ) compared(same_load)
        GROUP BY seen.ingest_date"""


CONVERSION_LOSSES_SQL = "\nUNION ALL\n".join(
    _conversion_losses_sql(dataset, field)
    for dataset in DATASETS
    for field in dataset.fields
    if field.conversion is not TEXT
)

DROPPED_VERSIONS_SQL = build_reference_sql(
    "dropped_versions",
    {
        "dropped_versions": "\nUNION ALL\n".join(
            [
                _versions(STAFFING, "typed_staffing", "clean_staffing_levels"),
                _versions(PROVIDERS, "typed_providers", "clean_providers"),
                _versions(CLAIMS, "typed_claims", "clean_claims"),
            ]
        )
    },
)
