"""DuckDB statements that cast and deduplicate each dataset.

The ``*_history`` statements alias the bronze tables so that a check can filter or replace them.
"""

from __future__ import annotations

from rosterlake.datasets import CLAIMS, PROVIDERS, STAFFING, VERSION_COLUMNS, Dataset
from rosterlake.functions.conversions import (
    COMPACT_DATE,
    DOUBLE,
    INT,
    ISO_DATE,
    LOOSE_DATE,
    TEXT,
)

CONVERSION_SQL = {
    TEXT: "$text",
    INT: r"""CASE WHEN regexp_full_match($text, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)[[:space:]]*')
        THEN TRY_CAST(regexp_extract($text, '-') || '0' || regexp_extract($text, '^[^.\d]*(\d*)', 1)
            AS INTEGER) END""",
    DOUBLE: r"""nullif(nullif(TRY_CAST(regexp_extract(
        $text, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1) AS DOUBLE),
        'inf'::DOUBLE), '-inf'::DOUBLE)""",
    ISO_DATE: r"""CASE WHEN regexp_full_match($text, '\d{4}-\d\d-\d\d') AND $text >= '0001'
        THEN try_strptime($text, '%Y-%m-%d')::DATE END""",
    COMPACT_DATE: r"""CASE WHEN regexp_full_match($text, '\d{8}') AND $text >= '0001'
        THEN try_strptime($text, '%Y%m%d')::DATE END""",
    LOOSE_DATE: r"""CASE WHEN trim($text) >= '0001'
        AND regexp_full_match(trim($text), '(?s)\d{4}(-\d\d?(-\d\d?([ T].*)?)?)?')
        THEN try_strptime(regexp_extract($text, '[\d-]+'), ['%Y-%m-%d', '%Y-%m', '%Y'])::DATE
        END""",
}


def _cast_sql(dataset: Dataset, history_table: str) -> str:
    columns = (
        CONVERSION_SQL[field.conversion].replace("$text", f"raw.{field.raw_name}")
        + f" AS {field.name}"
        for field in dataset.fields
    )
    return f"-- uses: {history_table}\nSELECT {', '.join([*columns, *VERSION_COLUMNS])} FROM {history_table} raw"


def _deduplicate_sql(dataset: Dataset, typed_table: str, *extra_keys: str) -> str:
    partition_by = ", ".join([*dataset.key, *extra_keys])
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in [*VERSION_COLUMNS, *dataset.names]
    )
    return (
        f"-- uses: {typed_table}\nSELECT * FROM {typed_table}\n"
        f"QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"
    )


HISTORY_DATASETS = {
    "staffing_history": STAFFING,
    "providers_history": PROVIDERS,
    "claims_history": CLAIMS,
}


def filtered_history_sql(condition: str) -> dict[str, str]:
    """Return statements that filter all three bronze histories by ``condition``."""
    return {
        name: f"SELECT * FROM {dataset.bronze_table} WHERE {condition}"
        for name, dataset in HISTORY_DATASETS.items()
    }


SILVER_SQL = {
    **filtered_history_sql("true"),
    "bronze_columns": " UNION ALL ".join(
        f"SELECT '{dataset.name}' AS dataset, '{dataset.bronze_table}' AS table_name, "
        f"{dataset.raw_names} AS expected"
        for dataset in HISTORY_DATASETS.values()
    ),
    "bronze_cells": " UNION ALL ".join(
        f"SELECT '{dataset.bronze_table}' AS table_name, ingest_date, "
        f"[{', '.join(dataset.raw_names)}] AS cells FROM {dataset.bronze_table}"
        for dataset in HISTORY_DATASETS.values()
    ),
    "typed_staffing": _cast_sql(STAFFING, "staffing_history"),
    "typed_providers": _cast_sql(PROVIDERS, "providers_history"),
    "typed_claims": _cast_sql(CLAIMS, "claims_history"),
    "clean_staffing_levels": _deduplicate_sql(STAFFING, "typed_staffing"),
    "clean_providers": _deduplicate_sql(PROVIDERS, "typed_providers"),
    "clean_claims": _deduplicate_sql(CLAIMS, "typed_claims"),
    "staffing_deliveries": _deduplicate_sql(STAFFING, "typed_staffing", "ingest_date"),
    "provider_snapshots": _deduplicate_sql(PROVIDERS, "typed_providers", "ingest_date"),
}
