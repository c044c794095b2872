"""Row-level upserts that rewrite only the affected partitions of a table.

Key matching is null-safe. Every function here is safe to rerun, including after a crash.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from rosterlake.datasets import VERSION_COLUMNS
from rosterlake.functions.dates import date_in_predicate, timestamp_literal, utc_now
from rosterlake.operators.joins import broadcast_if_small, join_null_safe
from rosterlake.operators.positions import split_by_keys
from rosterlake.operators.timeseries import collect_distinct_dates
from rosterlake.operators.versions import latest_per_key
from rosterlake.storage import materialize, spooled
from rosterlake.warehouse.tables import Table


def with_updated_at(df: DataFrame, updated_at: datetime | None = None) -> DataFrame:
    """Add a constant ``updated_at`` column, defaulting to the current UTC time."""
    return df.withColumn("updated_at", timestamp_literal(updated_at or utc_now()))


def replace_keys(
    table: Table,
    keys: DataFrame,
    new_df: DataFrame,
    partitions: Collection[date | None] = (),
    cluster: bool = True,
) -> None:
    """Delete the stored rows that match ``keys`` and insert ``new_df``.

    For a partitioned table, ``partitions`` must include every partition with a delete or insert.
    See ``Table.overwrite_partitions`` for ``cluster``.
    """
    affected_partitions = set(partitions) - {None} if table.partition_by else None
    _, unmatched_df = split_by_keys(table.read(affected_partitions), keys)
    table.rewrite(
        unmatched_df.unionByName(table.clustered(new_df) if cluster else new_df),
        affected_partitions or (),
    )


def distinct_keys_per_ingest_date(incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of key and ``ingest_date`` in the typed rows."""
    return incoming.selectExpr(*key, "ingest_date").distinct()


def merge_versions(
    table: Table,
    incoming: DataFrame,
    key: Sequence[str],
    updated_at: datetime | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Upsert each typed ``incoming`` row that has a new key or supersedes the stored version.

    Returns the changed keys with an ``action`` of 'inserted' or 'updated'. A stored row takes
    precedence over an identical incoming row, so merging the same rows again is a no-op.
    Insert-only merges append without rewriting any files. To avoid scanning ``incoming`` for its
    keys, pass the materialized result of ``distinct_keys_per_ingest_date`` as ``arrivals``.
    """
    table.recover()
    candidates = incoming.selectExpr("*", "false AS _stored").unionByName(
        _read_matching_rows(table, incoming, key, arrivals).selectExpr(
            "*", "true AS _stored"
        ),
        allowMissingColumns=True,
    )
    stored_date_agg = {"_stored_in": "max(CASE WHEN _stored THEN ingest_date END)"}
    latest_df = latest_per_key(candidates, key, VERSION_COLUMNS, totals=stored_date_agg)

    with spooled(latest_df.filter("NOT _stored").drop("_stored")) as changes:
        insert_dates, delete_dates = collect_distinct_dates(
            changes, "ingest_date", "_stored_in"
        )
        upserts = with_updated_at(changes.drop("_stored_in"), updated_at)
        if any(delete_dates):
            updated_keys = changes.filter("_stored_in IS NOT NULL").selectExpr(*key)
            replace_keys(
                table, updated_keys, upserts, insert_dates | delete_dates, cluster=False
            )
        elif insert_dates:
            table.append(upserts, cluster=False)
        action_expr = "if(_stored_in IS NULL, 'inserted', 'updated') AS action"
        return materialize(changes.selectExpr(*key, action_expr))


def with_merge_actions(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the merge ``action`` to each row of a merged table, using 'kept' for unchanged rows."""
    key = changes.drop("action").columns
    return join_null_safe(df, changes, key, "left").fillna({"action": "kept"})


def _read_matching_rows(
    table: Table, incoming: DataFrame, key: Sequence[str], arrivals: DataFrame | None
) -> DataFrame:
    """Read the stored rows whose key matches an incoming row.

    Most of a partitioned table is history that a load does not affect, so the scan is minimized.
    Predicate pushdown skips row groups that lack the incoming keys' dates. Value columns only break
    ties within an ingest date, so only key and version columns are read from other partitions.
    """
    stored_df = table.read().drop("updated_at")
    if not (table.partitions() if table.partition_by else stored_df.inputFiles()):
        return stored_df
    keys = (
        materialize(distinct_keys_per_ingest_date(incoming, key))
        if arrivals is None
        else arrivals
    )
    if table.partition_by:
        date_key_cols = [
            name for name, sql_type in keys.dtypes if name in key and sql_type == "date"
        ]
        ingest_dates, *key_dates = collect_distinct_dates(
            keys, "ingest_date", *date_key_cols
        )
        for name, dates in zip(date_key_cols, key_dates, strict=True):
            stored_df = stored_df.filter(date_in_predicate(name, dates))
        ingest_date_filter = date_in_predicate("ingest_date", ingest_dates)
        versions_only = stored_df.filter(f"NOT {ingest_date_filter}").selectExpr(
            *key, *VERSION_COLUMNS
        )
        stored_df = stored_df.filter(ingest_date_filter).unionByName(
            versions_only, allowMissingColumns=True
        )
    return join_null_safe(
        stored_df, broadcast_if_small(keys.selectExpr(*key)), key, "semi"
    )
