"""Bronze job: load landed CSV records, unchanged, into Parquet partitioned by ingest date."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, count, expr, md5, substring

from rosterlake.datasets import DATASETS, Dataset
from rosterlake.functions.dates import (
    as_utc,
    date_in_predicate,
    timestamp_literal,
    utc_now,
)
from rosterlake.jobs.common import JobReport, Mode, logger
from rosterlake.operators.joins import broadcast_if_small
from rosterlake.operators.reshape import create_local_dataframe, union_labelled
from rosterlake.session import concurrently
from rosterlake.sources.landing import filter_drops, list_paths, open_files, read_drops
from rosterlake.warehouse import Warehouse
from rosterlake.warehouse.inventory import partition_totals
from rosterlake.warehouse.layout import FILE_VERSION_KEY

# The fraction of records or providers in a development sample.
SAMPLE_FRACTION = 0.05
SAMPLE_BUCKETS = 10_000


def run_bronze(
    warehouse: Warehouse,
    mode: Mode | str,
    start_date: date | None = None,
    *,
    sample: bool | str = False,
    job_name: str = "bronze",
    run_time: datetime | None = None,
) -> JobReport:
    """Load the landed files of all datasets into bronze, adding a ``loaded_at`` timestamp.

    Only partitions with incoming records are overwritten, so a rerun creates no duplicates.
    If ``sample`` is True or 'true' (case-insensitive), each record is kept with 5% probability.
    """
    first_date = Mode(mode).first_date(start_date)
    loaded_at = timestamp_literal(run_time or utc_now())
    should_sample = str(sample).lower() == "true"
    report = JobReport(job_name)

    def load_dataset(dataset: Dataset) -> None:
        table = warehouse.bronze(dataset)
        raw_df = read_drops(
            warehouse.spark, warehouse.config.landing_dir, dataset, first_date
        )
        selected_df = (
            raw_df.sample(fraction=SAMPLE_FRACTION) if should_sample else raw_df
        )
        bronze_df = selected_df.drop("path").withColumn("loaded_at", loaded_at)
        write = partial(table.overwrite_partitions, bronze_df, cluster=False)
        # Count the input independently so that data loss is detectable; counting parses no fields.
        written_partitions, record_count = concurrently(
            warehouse.spark, [write, raw_df.count]
        )
        report.partitions_written[table.name] = sorted(written_partitions)
        report.records_read[table.name] = record_count
        report.table_rows[table.name] = table.read().count()

    concurrently(
        warehouse.spark, (partial(load_dataset, dataset) for dataset in DATASETS)
    )
    report.log()
    return report


def load_landed_files(
    warehouse: Warehouse, dataset: Dataset, load_times: Mapping[str, datetime]
) -> DataFrame:
    """Upsert landed files into bronze, given a mapping of file path to load timestamp.

    Rows from another version of a file are deleted, even if it is now empty; all other rows are
    preserved. Versions already in bronze are skipped. Returns each file's ``path`` and ``version``.
    """
    spark = warehouse.spark
    table = warehouse.bronze(dataset)
    root = warehouse.config.landing_dir
    landed = filter_drops(list_paths(spark, root, load_times), dataset).collect()
    if len(landed) < len(load_times):
        logger.warning(
            "bronze: %d landed files have vanished", len(load_times) - len(landed)
        )

    def build_manifest(files: list[Row]) -> DataFrame:
        rows = (
            (file.path, file.version, as_utc(load_times[file.path])) for file in files
        )
        return create_local_dataframe(
            spark, rows, "path string, version string, loaded_at timestamp_ntz"
        )

    def read_records(files: list[Row]) -> DataFrame:
        return open_files(build_manifest(files), root).records(
            dataset, "version", "loaded_at"
        )

    def filter_existing_rows(files: list[Row], how: str) -> DataFrame:
        df = table.read_with_hidden({file.ingest_date for file in files})
        return df.join(
            broadcast_if_small(build_manifest(files).select("path")), "path", how
        )

    table.recover()
    loaded_versions = dict(
        filter_existing_rows(landed, "semi")
        .select(*FILE_VERSION_KEY)
        .distinct()
        .collect()
    )
    if changed_files := [
        f for f in landed if loaded_versions.get(f.path, f.version) != f.version
    ]:
        df = filter_existing_rows(changed_files, "anti").unionByName(
            read_records(changed_files)
        )
        table.rewrite(df, {f.ingest_date for f in changed_files})
    if new_files := [f for f in landed if f.path not in loaded_versions]:
        table.append(read_records(new_files), cluster=False)
    return build_manifest(landed).select(*FILE_VERSION_KEY)


def compute_control_totals(warehouse: Warehouse, report: JobReport) -> DataFrame:
    """Return row count, provider count and latest load time per table and partition.

    The ``written`` column flags the partitions written by this load.
    """

    def build_load_aggs(dataset: Dataset) -> dict[str, Column]:
        written = date_in_predicate(
            "ingest_date", report.partitions_written[dataset.bronze_table]
        )
        return {"loaded_at": F.max("loaded_at"), "written": expr(written)}

    return _aggregate_by_partition(warehouse, build_load_aggs)


def completeness(warehouse: Warehouse) -> DataFrame:
    """Count rows, providers and ``null_cells`` in all string columns, per table and partition."""

    def count_null_cells(dataset: Dataset) -> dict[str, Column]:
        non_null_count = f"size(array_compact(array({', '.join(dataset.raw_names)})))"
        return {"null_cells": expr(f"sum({len(dataset.fields)} - {non_null_count})")}

    return _aggregate_by_partition(warehouse, count_null_cells)


def is_sampled(id_column: str, fraction: float = SAMPLE_FRACTION) -> Column:
    """Return whether an id is sampled. Hashing only the id keeps this consistent across tables."""
    bucket = (
        conv(substring(md5(id_column), 1, 8), 16, 10).cast("bigint") % SAMPLE_BUCKETS
    )
    return bucket < round(fraction * SAMPLE_BUCKETS)


def copy_provider_sample(
    bronze: Mapping[Dataset, DataFrame],
    target: Warehouse,
    fraction: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Overwrite the bronze tables of ``target`` with the full history of a sample of providers.

    Unlike row-level sampling, this keeps the tables joinable. Returns, per table and ingest date,
    the ``source_rows`` and the copy's ``sampled_rows`` and ``sampled_providers``.
    """

    def copy_dataset(dataset: Dataset) -> DataFrame:
        table = target.bronze(dataset)
        id_column = dataset.raw_provider_id
        table.overwrite(bronze[dataset].filter(is_sampled(id_column, fraction)))
        source_counts = (
            bronze[dataset].groupBy("ingest_date").agg(count("*").alias("source_rows"))
        )
        sample_counts = partition_totals(table.read(), id_column).withColumnsRenamed(
            {"row_count": "sampled_rows", "provider_count": "sampled_providers"}
        )
        return source_counts.join(sample_counts, "ingest_date", "left").fillna(0)

    totals = concurrently(
        target.spark, (partial(copy_dataset, dataset) for dataset in bronze)
    )
    table_names = [dataset.bronze_table for dataset in bronze]
    return union_labelled("table_name", dict(zip(table_names, totals, strict=True)))


def _aggregate_by_partition(
    warehouse: Warehouse, build_aggs: Callable[[Dataset], dict[str, Column]]
) -> DataFrame:
    totals_by_table = {
        dataset.bronze_table: partition_totals(
            warehouse.bronze(dataset).read(),
            dataset.raw_provider_id,
            **build_aggs(dataset),
        )
        for dataset in DATASETS
    }
    return union_labelled("table_name", totals_by_table)
