"""Silver layer: build typed fact and dimension tables from bronze, in full or incrementally."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode_outer, expr

from rosterlake.datasets import (
    CLAIMS,
    DATASETS,
    DIMENSIONS,
    PROVIDERS,
    STAFFING,
    VERSION_COLUMNS,
    Dataset,
)
from rosterlake.functions.dates import date_in_predicate, utc_now
from rosterlake.jobs.common import JobReport, Mode, count_table_rows
from rosterlake.operators.joins import broadcast_if_small, join_null_safe
from rosterlake.operators.reshape import union_labelled
from rosterlake.operators.timeseries import collect_distinct_dates
from rosterlake.operators.versions import latest_per_key
from rosterlake.plans.silver import (
    clean,
    filter_staffing_by_dates,
    typed,
    typed_versions_for_keys,
)
from rosterlake.session import concurrently
from rosterlake.sources.dates import dim_dates
from rosterlake.storage import materialize
from rosterlake.warehouse import Warehouse
from rosterlake.warehouse.inventory import partition_totals
from rosterlake.warehouse.merge import merge_versions, replace_keys, with_updated_at

# One representative column per dataset, summed as a control total.
CONTROL_COLUMNS = {
    STAFFING: "hrs_registered_nurses",
    PROVIDERS: "num_certified_beds",
    CLAIMS: "observed_score",
}


def run_silver(
    warehouse: Warehouse,
    mode: Mode | str,
    start_date: date | None = None,
    *,
    reconcile: bool = False,
    job_name: str = "silver",
    run_time: datetime | None = None,
) -> JobReport:
    """Rebuild the dimensions from all of bronze, and load the fact table in full or incrementally.

    By default, an incremental run deduplicates rows ingested on or after ``start_date`` and
    overwrites the partitions present in the result. It never reads older data, so a corrected day
    ends up in two partitions. With ``reconcile`` those keys are also resolved against history, and
    the table exactly matches a full rebuild.
    """
    mode = Mode(mode)
    first_date = mode.first_date(start_date)
    run_time = run_time or utc_now()
    recent_df = warehouse.bronze(STAFFING).read_since(first_date)

    def rebuild(dataset: Dataset) -> None:
        overwrite_silver(warehouse, dataset, warehouse.bronze(dataset).read(), run_time)

    def build_fact() -> None:
        if mode is Mode.FULL:
            rebuild(STAFFING)
        elif reconcile:
            tables = warehouse.bronze(STAFFING), warehouse.silver(STAFFING)
            ingest_dates = {
                day
                for table in tables
                for day in table.partitions()
                if day >= first_date
            }
            reconcile_drops(warehouse, STAFFING, ingest_dates, run_time)
        else:
            latest_df = with_updated_at(clean(recent_df, STAFFING), run_time)
            warehouse.silver(STAFFING).overwrite_partitions(latest_df, cluster=False)

    dimension_tasks = (partial(rebuild, dataset) for dataset in DIMENSIONS)
    build_dates = partial(overwrite_dates, warehouse, run_time)
    concurrently(warehouse.spark, [build_fact, *dimension_tasks, build_dates])

    row_counts = count_table_rows(warehouse.bronze_db, warehouse.silver_db)
    rows_read = {
        dataset.bronze_table: row_counts[dataset.bronze_table] for dataset in DATASETS
    }
    if mode is Mode.INCREMENTAL:
        rows_read[STAFFING.bronze_table] = recent_df.count()
    report = JobReport(job_name, rows_read, row_counts)
    report.log()
    return report


def overwrite_silver(
    warehouse: Warehouse,
    dataset: Dataset,
    bronze_df: DataFrame,
    run_time: datetime | None = None,
) -> None:
    """Overwrite a dataset's silver table with the latest record per key in ``bronze_df``.

    Deduplication and writing run in the same tasks, so the rows are shuffled only once.
    """
    warehouse.silver(dataset).overwrite(
        with_updated_at(clean(bronze_df, dataset), run_time), cluster=False
    )


def overwrite_dates(warehouse: Warehouse, run_time: datetime | None = None) -> None:
    """Generate the date dimension for the warehouse's period."""
    dates_df = dim_dates(warehouse.spark, warehouse.config.period)
    warehouse.dates.overwrite(with_updated_at(dates_df, run_time))


def merge_into_silver(
    warehouse: Warehouse,
    dataset: Dataset,
    bronze_df: DataFrame,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert bronze rows into their silver table, keeping exactly one row per key.

    No other bronze history is read. Returns the changed keys with their ``action``.
    """
    table = warehouse.silver(dataset)
    return merge_versions(table, typed(bronze_df, dataset), dataset.key, run_time)


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, provider count and control total per silver table and ingest date."""
    tables = {
        dataset.silver_table: (warehouse.silver(dataset).read(), column)
        for dataset, column in CONTROL_COLUMNS.items()
    }
    dates_df = warehouse.dates.read().selectExpr(
        "date_key", "date(NULL) AS ingest_date", "string(NULL) AS provider_id"
    )
    tables[warehouse.dates.name] = (dates_df, "date_key")
    return union_labelled(
        "table_name",
        {
            name: partition_totals(
                df, "provider_id", control_total=F.sum(column).cast("double")
            )
            for name, (df, column) in tables.items()
        },
    )


def reconcile_drops(
    warehouse: Warehouse,
    dataset: Dataset,
    drops: Collection[date],
    run_time: datetime | None = None,
) -> None:
    """Recompute the latest version of each key that is or was in the given bronze partitions.

    Reloading a bronze partition can remove a key's latest version. The key then falls back to an
    older version or is deleted, so the other ingest dates are searched too. That lookup reads only
    key and version columns; full rows are read only from partitions with a new latest version.
    """
    bronze_table = warehouse.bronze(dataset)
    silver_table = warehouse.silver(dataset)
    key = dataset.key
    silver_table.recover()
    existing_keys_df = (
        silver_table.read().filter(date_in_predicate("ingest_date", drops)).select(*key)
    )
    incoming_keys_df = typed(bronze_table.read(drops), dataset, []).select(*key)
    affected_keys_df = materialize(incoming_keys_df.union(existing_keys_df).distinct())

    # Other bronze partitions are unchanged, so skip rows from them that are still the latest.
    is_unchanged = (
        f"won_in <=> stored_in AND NOT {date_in_predicate('stored_in', drops)}"
    )
    key_partitions_df = locate_key_partitions(
        bronze_table.read(), silver_table.read(), dataset, affected_keys_df
    )
    changes_df = materialize(key_partitions_df.filter(f"NOT ({is_unchanged})"))

    new_partitions, old_partitions = collect_distinct_dates(
        changes_df, "won_in", "stored_in"
    )
    if new_partitions:
        changed_keys_df = changes_df.select(*key)
        candidates_df = typed_versions_for_keys(
            bronze_table.read(new_partitions), dataset, changed_keys_df
        )
        latest_df = with_updated_at(
            latest_per_key(candidates_df, key, VERSION_COLUMNS), run_time
        )
        replace_keys(
            silver_table, changed_keys_df, latest_df, new_partitions | old_partitions
        )


def locate_key_partitions(
    bronze_df: DataFrame, silver_df: DataFrame, dataset: Dataset, keys_df: DataFrame
) -> DataFrame:
    """Locate each key's latest bronze version (``won_in``) and silver partitions (``stored_in``).

    Staffing history is scanned for the keys' work dates only, and no other keys are aggregated.
    """
    if dataset is STAFFING:
        [dates] = collect_distinct_dates(keys_df, "work_date")
        bronze_df = filter_staffing_by_dates(bronze_df, dates)
        silver_df = silver_df.filter(date_in_predicate("work_date", dates))
    key_partitions_df = silver_df.selectExpr(*dataset.key, "ingest_date AS stored_in")
    versions_df = typed(bronze_df, dataset, []).unionByName(
        key_partitions_df, allowMissingColumns=True
    )
    return (
        join_null_safe(versions_df, broadcast_if_small(keys_df), dataset.key, "semi")
        .groupBy(*dataset.key)
        .agg(
            expr("max(struct(loaded_at, ingest_date)).ingest_date AS won_in"),
            collect_set("stored_in").alias("stored_in"),
        )
        .withColumn("stored_in", explode_outer("stored_in"))
    )
