"""Silver layer: rename, cast and deduplicate the bronze history to one version per key.

No rows are rejected: unparseable values become null, and null is a valid key value. Deduplication
keeps the version with the latest ``loaded_at``, breaking ties by the latest ``ingest_date`` and
then by the greatest typed values in column order.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from rosterlake.datasets import STAFFING, VERSION_COLUMNS, Dataset, Field
from rosterlake.functions.conversions import COMPACT_DATE
from rosterlake.operators.casting import convert_columns
from rosterlake.operators.positions import POSITION, split_by_keys, with_position
from rosterlake.operators.versions import latest_per_key
from rosterlake.sources.dates import Period, date_spine


def typed(
    raw: DataFrame, dataset: Dataset, columns: Sequence[str] | None = None
) -> DataFrame:
    """Cast every bronze row to the silver schema, keeping its key and version columns.

    If ``columns`` is given, omit other columns unless they are needed as tiebreakers.
    """
    return _cast_columns(_with_typed_key(raw, dataset), dataset, columns)


def typed_versions_for_keys(
    bronze: DataFrame, dataset: Dataset, keys: DataFrame
) -> DataFrame:
    """Like ``typed``, but filter the stored bronze rows to ``keys`` before casting."""
    prefixed_keys = keys.toDF(*(f"_{name}" for name in keys.columns))
    matched, _ = split_by_keys(_with_typed_key(bronze, dataset), prefixed_keys)
    return _cast_columns(matched, dataset, None)


def typed_staffing_in_period(
    raw: DataFrame, period: Period, columns: Sequence[str]
) -> DataFrame:
    """Like ``typed``, for staffing rows with a work date in the period.

    Work dates are yyyyMMdd strings, which sort chronologically, so the period filter can be pushed
    down to the Parquet scan. The remaining dates are joined to the calendar instead of parsed.
    """
    start = _format_work_date(period.start)
    end = _format_work_date(period.end)
    calendar = date_spine(raw.sparkSession, period).selectExpr(
        "replace(string(date), '-', '') AS workdate", "date AS _work_date"
    )
    keyed = (
        raw.filter(f"workdate >= '{start}' AND workdate <= '{end}'")
        .join(broadcast(calendar), "workdate")
        .selectExpr("*", "provnum AS _provider_id")
    )
    return _cast_columns(keyed, STAFFING, columns)


def filter_staffing_by_dates(
    raw: DataFrame, dates: Collection[date | None]
) -> DataFrame:
    """Filter bronze staffing rows to the given work dates; None selects unparseable dates.

    Unparseable dates use a separate scan so that the main scan can still skip row groups.
    """
    dated = raw.filter(
        col("workdate").isin(sorted(_format_work_date(day) for day in dates if day))
    )
    undated = raw.filter(f"{COMPACT_DATE.sql('workdate')} IS NULL")
    return dated.union(undated) if None in dates else dated


def clean(
    raw: DataFrame, dataset: Dataset, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest typed record per key, optionally projected to the key and ``columns``.

    Pass the columns here instead of selecting them afterwards. All columns act as tiebreakers,
    so Spark cannot prune any of them automatically.
    """
    return _get_latest_records(typed(raw, dataset, columns), dataset.key, columns)


def clean_staffing_in_period(
    raw: DataFrame, period: Period, columns: Sequence[str]
) -> DataFrame:
    """Like ``clean``, for staffing rows with a work date in the period."""
    return _get_latest_records(
        typed_staffing_in_period(raw, period, columns), STAFFING.key, columns
    )


def deduplicate_per_ingest_date(
    raw: DataFrame, dataset: Dataset, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the latest record per key and ``ingest_date``."""
    return _get_latest_records(
        typed(raw, dataset, columns), [*dataset.key, "ingest_date"], columns
    )


def get_latest_positions(bronze: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the position and ``ingest_date`` of the latest stored bronze row, one per key."""
    versions = _cast_columns(
        _with_typed_key(with_position(bronze), dataset), dataset, None, *POSITION
    )
    return latest_per_key(
        versions, dataset.key, VERSION_COLUMNS, columns=[*POSITION, "ingest_date"]
    )


def _format_work_date(day: date) -> str:
    return day.isoformat().replace("-", "")


def _with_typed_key(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Add the typed key columns, using their silver names prefixed with an underscore."""
    key_exprs = (
        f"{conversion.sql(raw_name)} AS _{name}"
        for raw_name, name, conversion in dataset.key_fields
    )
    return raw.selectExpr("*", *key_exprs)


def _cast_columns(
    keyed: DataFrame,
    dataset: Dataset,
    columns: Sequence[str] | None,
    *passthrough_columns: str,
) -> DataFrame:
    fields = [
        Field(f"_{field.name}", field.name) if field.name in dataset.key else field
        for field in (dataset.fields if columns is None else dataset.deciding(columns))
    ]
    return convert_columns(keyed, fields, *VERSION_COLUMNS, *passthrough_columns)


def _get_latest_records(
    versions: DataFrame, key: Sequence[str], columns: Sequence[str] | None
) -> DataFrame:
    if columns is None:
        return latest_per_key(versions, key, VERSION_COLUMNS)
    if not columns:
        return versions.selectExpr(*key).distinct()
    return latest_per_key(versions, key, VERSION_COLUMNS, columns=[*key, *columns])
