"""Table maintenance: archive bronze history and repair the fact table."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_count,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    struct,
)

from rosterlake.datasets import DATASETS, STAFFING, VERSION_COLUMNS, Dataset
from rosterlake.functions.dates import date_in_predicate
from rosterlake.jobs.silver import CONTROL_COLUMNS
from rosterlake.operators.positions import build_position_bitmaps, split_by_bitmaps
from rosterlake.operators.reshape import union_labelled
from rosterlake.operators.timeseries import collect_distinct_dates
from rosterlake.plans.silver import typed, get_latest_positions
from rosterlake.session import concurrently
from rosterlake.storage import materialize
from rosterlake.warehouse import Warehouse
from rosterlake.warehouse.merge import replace_keys, with_updated_at


def archive_history(warehouse: Warehouse, cutoff: date) -> None:
    """Move duplicate and superseded rows ingested before ``cutoff`` to the archive tables.

    Each key's latest pre-cutoff row is retained even if a newer partition supersedes it, so
    archiving never affects silver, however the newer partitions change. A table and its archive are
    updated atomically, and partitions with nothing to archive are not rewritten.
    """

    def archive_dataset(dataset: Dataset) -> None:
        bronze_table = warehouse.bronze(dataset)
        archive_table = warehouse.archive(dataset)
        bronze_table.recover()
        archive_table.declare(dataset.bronze_schema)
        if not (
            ingest_dates := [day for day in bronze_table.partitions() if day < cutoff]
        ):
            return
        history_df = bronze_table.read_with_hidden(ingest_dates)
        latest_bitmaps_df = build_position_bitmaps(
            get_latest_positions(history_df, dataset), "ingest_date"
        )
        counts_before = history_df.groupBy("ingest_date").count().collect()
        counts_after = (
            latest_bitmaps_df.groupBy("ingest_date")
            .agg(F.sum(bitmap_count("_bits")))
            .collect()
        )
        if affected_dates := {day for day, _ in set(counts_before) - set(counts_after)}:
            retained_df, obsolete_df = split_by_bitmaps(
                history_df.filter(date_in_predicate("ingest_date", affected_dates)),
                latest_bitmaps_df,
            )
            with bronze_table.change() as transaction:
                transaction.add(archive_table, obsolete_df)
                transaction.replace_partitions(
                    bronze_table, retained_df, affected_dates
                )

    concurrently(
        warehouse.spark, (partial(archive_dataset, dataset) for dataset in DATASETS)
    )


def compute_archive_totals(warehouse: Warehouse) -> DataFrame:
    """Count retained and archived rows, and sum retained values, per bronze table and ingest date."""

    def compute_totals(dataset: Dataset) -> DataFrame:
        column = CONTROL_COLUMNS[dataset]
        retained_df = typed(warehouse.bronze(dataset).read(), dataset, [column])
        archived_df = (
            warehouse.archive(dataset).read().selectExpr("ingest_date", "false", "NULL")
        )
        return (
            retained_df.selectExpr(
                "ingest_date", "true AS kept", f"double({column}) AS value"
            )
            .union(archived_df)
            .groupBy("ingest_date")
            .agg(
                count_if("kept").alias("kept_rows"),
                count_if(~col("kept")).alias("archived_rows"),
                F.sum("value").alias("kept_total"),
            )
        )

    return union_labelled(
        "table_name", {ds.bronze_table: compute_totals(ds) for ds in DATASETS}
    )


def repair_fact_table(
    warehouse: Warehouse, run_time: datetime | None = None
) -> DataFrame:
    """Repair the fact table to match a full rebuild, rewriting only the partitions that differ.

    Returns the changed rows with an ``action`` of 'removed' or 'added'. Duplicates of a correct row
    are also removed but not reported. Both tables are read once and compared in one shuffle by key.
    """
    fact_table = warehouse.silver(STAFFING)
    key = STAFFING.key
    fact_table.recover()
    drifted_df = materialize(
        _find_drifted_keys(warehouse.bronze(STAFFING).read(), fact_table.read())
    )
    removed_df = drifted_df.select(*key, inline("wrong"))
    restored_df = drifted_df.filter(
        "due IS NOT NULL AND (n_right != 1 OR shares_partition)"
    )
    restored_df = restored_df.select(*key, "due.*")
    key_partitions_df = removed_df.union(restored_df).select(*key, "ingest_date")
    [partitions] = collect_distinct_dates(key_partitions_df, "ingest_date")
    if partitions:
        replace_keys(
            fact_table,
            key_partitions_df,
            with_updated_at(restored_df, run_time),
            partitions,
        )
    added_df = drifted_df.filter("due IS NOT NULL AND n_right = 0").select(
        *key, "due.*"
    )
    return union_labelled("action", {"removed": removed_df, "added": added_df})


def _find_drifted_keys(bronze_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Find keys not stored as exactly one expected row (``due``), with mismatches in ``wrong``."""
    key = STAFFING.key
    row_struct = struct(
        *VERSION_COLUMNS, *(name for name in STAFFING.names if name not in key)
    )
    versions_df = typed(bronze_df, STAFFING).select(*key, row_struct.alias("version"))
    return (
        versions_df.unionByName(
            fact_df.select(*key, row_struct.alias("held")), allowMissingColumns=True
        )
        .groupBy(*key)
        .agg(F.max("version").alias("due"), collect_list("held").alias("held"))
        .withColumn("wrong", expr("filter(held, one -> NOT one <=> due)"))
        .selectExpr(
            *key,
            "due",
            "wrong",
            "size(held) - size(wrong) AS n_right",
            "array_contains(wrong.ingest_date, due.ingest_date) AS shares_partition",
        )
        .filter("n_right != 1 OR size(wrong) > 0")
    )
