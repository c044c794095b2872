"""Incrementally update silver tables from the files appended to bronze."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterlake.datasets import Dataset, to_ddl
from rosterlake.jobs.silver import reconcile_drops
from rosterlake.operators.joins import join_null_safe
from rosterlake.plans.silver import typed
from rosterlake.session import concurrently
from rosterlake.storage import materialize
from rosterlake.streaming.history import BronzeStreamConsumer
from rosterlake.streaming.runner import FILES_PER_BATCH
from rosterlake.warehouse import Table, Warehouse
from rosterlake.warehouse.merge import (
    distinct_keys_per_ingest_date,
    merge_versions,
    replace_keys,
)


def start_silver_upsert(
    warehouse: Warehouse,
    dataset: Dataset,
    *,
    track_sightings: bool = False,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Upsert each micro-batch of new bronze rows into the dataset's silver table.

    Rows are deduplicated by version rather than arrival order, and deletes in bronze are propagated.
    ``track_sightings`` also records the first and last ingest date of each key, including those of
    superseded rows; see ``with_seen_dates``.
    """
    table = warehouse.silver(dataset)
    key = dataset.key
    seen_dates_table = _sightings(warehouse, dataset) if track_sightings else None

    def upsert_batch(batch_df: DataFrame) -> None:
        versions = typed(batch_df, dataset)
        incoming_keys = materialize(distinct_keys_per_ingest_date(versions, key))
        tasks = [partial(merge_versions, table, versions, key, arrivals=incoming_keys)]
        if seen_dates_table:
            tasks.append(
                partial(_upsert_seen_dates, seen_dates_table, incoming_keys, key)
            )
        concurrently(warehouse.spark, tasks)

    reconcile = partial(reconcile_drops, warehouse, dataset)
    consumer = BronzeStreamConsumer(
        warehouse, dataset, f"{dataset.silver_table}_upsert", upsert_batch, reconcile
    )
    return consumer.start(interval, files_per_batch)


def with_seen_dates(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    """Return the silver table with each key's ``first_seen`` and ``last_seen`` ingest dates."""
    seen_dates = _sightings(warehouse, dataset).read()
    return join_null_safe(
        warehouse.silver(dataset).read(), seen_dates, dataset.key, "left"
    )


def _sightings(warehouse: Warehouse, dataset: Dataset) -> Table:
    table = warehouse.silver_db.table(f"{dataset.silver_table}_sightings")
    key_types = {field.name: field.conversion.sql_type for field in dataset.key_fields}
    table.declare(f"{to_ddl(key_types)}, first_seen date, last_seen date")
    return table


def _upsert_seen_dates(table: Table, versions: DataFrame, key: Sequence[str]) -> None:
    """Extend the stored date range of each key in ``versions``, writing only if a range changes."""
    table.recover()
    incoming_ranges = versions.groupBy(*key).agg(
        F.min("ingest_date").alias("earliest"), F.max("ingest_date").alias("latest")
    )
    updated_ranges = materialize(
        join_null_safe(incoming_ranges, table.read(), key, "left")
        .filter("first_seen IS NULL OR earliest < first_seen OR latest > last_seen")
        .selectExpr(
            *key,
            "least(earliest, first_seen) AS first_seen",
            "greatest(latest, last_seen) AS last_seen",
        )
    )
    if not updated_ranges.isEmpty():
        replace_keys(table, updated_ranges.select(*key), updated_ranges)
