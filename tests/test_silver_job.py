"""Tests for full builds, incremental builds and merges in the silver layer."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rosterlake import storage
from rosterlake.datasets import CLAIMS, DATASETS, PROVIDERS, STAFFING
from rosterlake.inputs import ExportTables
from rosterlake.jobs.silver import merge_into_silver, overwrite_silver, run_silver
from rosterlake.plans.silver import clean
from rosterlake.warehouse import Table
from rosterlake.warehouse.journal import Journal
from tests.builders import (
    WEEK_1,
    WEEK_2,
    WEEK_3,
    bronze_rows,
    list_data_files,
    seed_bronze,
    make_staffing_row,
    stopped_at,
)
from tests.comparison import assert_rows_equal

WORK_DATE = "20240401"


def read_staffing_fact(warehouse):
    df = warehouse.silver(STAFFING).read()
    return df.select("provider_id", "hrs_registered_nurses", "ingest_date")


def merge(warehouse, *rows):
    return merge_into_silver(
        warehouse, STAFFING, bronze_rows(warehouse.spark, STAFFING, rows)
    )


def test_full_build_overwrites_tables_and_sets_updated_at(warehouse):
    run_time = datetime(2024, 8, 12, 7)
    merge(warehouse, make_staffing_row("left over", WORK_DATE, "1", WEEK_3))
    seed_bronze(
        warehouse,
        [
            make_staffing_row("a", WORK_DATE, "1"),
            make_staffing_row("a", WORK_DATE, "2", WEEK_2),
        ],
        a="XA",
    )
    report = run_silver(warehouse, "full", WEEK_3, run_time=run_time)

    assert_rows_equal(read_staffing_fact(warehouse), [("a", 2.0, WEEK_2)])
    providers_df = warehouse.silver(PROVIDERS).read()
    assert_rows_equal(
        providers_df.select("ingest_date", "updated_at"), [(WEEK_1, run_time)]
    )
    bronze_counts = {"daily_staffing_raw": 2, "providers_raw": 1, "claims_raw": 1}
    silver_counts = {
        "fct_staffing_levels": 1,
        "dim_providers": 1,
        "dim_claims": 1,
        "dim_dates": 91,
    }
    assert (report.records_read, report.table_rows) == (
        bronze_counts,
        bronze_counts | silver_counts,
    )


def test_incremental_build_preserves_older_partitions_unless_reconciling(warehouse):
    table = warehouse.silver(STAFFING)
    seed_bronze(warehouse, [make_staffing_row("a", WORK_DATE, "1")])
    run_silver(warehouse, "full")
    original_files = list_data_files(table)

    seed_bronze(warehouse, [make_staffing_row("a", WORK_DATE, "2", WEEK_2)], a="XA")
    report = run_silver(warehouse, "incremental", WEEK_2)
    assert_rows_equal(
        read_staffing_fact(warehouse), [("a", 1.0, WEEK_1), ("a", 2.0, WEEK_2)]
    )
    assert original_files < list_data_files(table)
    assert (
        report.records_read[STAFFING.bronze_table]
        == report.table_rows[CLAIMS.silver_table]
        == 1
    )

    report = run_silver(warehouse, "incremental", WEEK_2, reconcile=True)
    assert_rows_equal(read_staffing_fact(warehouse), [("a", 2.0, WEEK_2)])
    assert table.partitions() == [WEEK_2]
    assert report.records_read[STAFFING.bronze_table] == 1


def test_reconcile_restores_previous_version_when_reload_removes_latest(
    spark, warehouse, any_size
):
    latest_loaded_row = make_staffing_row(
        "settled", WORK_DATE, "1", WEEK_1, loaded_at=datetime(2025, 1, 1)
    )
    older_rows = [
        latest_loaded_row,
        make_staffing_row("falls back", WORK_DATE, "2", WEEK_2),
        make_staffing_row(None, "?", "2", WEEK_2),
    ]
    replaced_rows = [
        make_staffing_row(provider_id, WORK_DATE, "3", WEEK_3)
        for provider_id in ("falls back", "goes", "revised")
    ]
    seed_bronze(
        warehouse,
        [*older_rows, *replaced_rows, make_staffing_row(None, None, "3", WEEK_3)],
    )
    run_silver(warehouse, "full")
    week_1_files = list_data_files(warehouse.silver(STAFFING), WEEK_1)

    reloaded_rows = [
        make_staffing_row(provider_id, WORK_DATE, "0", WEEK_3)
        for provider_id in ("settled", "revised", "new")
    ]
    warehouse.bronze(STAFFING).overwrite_partitions(
        bronze_rows(spark, STAFFING, reloaded_rows)
    )
    run_silver(warehouse, "incremental", WEEK_3, reconcile=True)

    assert_rows_equal(
        read_staffing_fact(warehouse),
        [
            ("settled", 1.0, WEEK_1),
            ("falls back", 2.0, WEEK_2),
            (None, 2.0, WEEK_2),
            ("revised", 0.0, WEEK_3),
            ("new", 0.0, WEEK_3),
        ],
    )
    assert week_1_files < list_data_files(warehouse.silver(STAFFING))


def test_reconcile_matches_full_build_on_edge_cases(spark, warehouse, odd_export):
    start_date = date(2024, 7, 1)
    bronze_table = warehouse.bronze(STAFFING)
    raw_df = ExportTables(spark, odd_export).bronze(STAFFING)
    bronze_table.overwrite(raw_df)
    overwrite_silver(warehouse, STAFFING, raw_df)
    bronze_table.overwrite_partitions(
        raw_df.filter((raw_df.ingest_date >= start_date) & (F.hash("hrs_rn") < 0))
    )
    run_silver(warehouse, "incremental", start_date, reconcile=True)
    silver_df = warehouse.silver(STAFFING).read().drop("updated_at")
    assert_rows_equal(silver_df, clean(bronze_table.read(), STAFFING))


@pytest.mark.parametrize("mode, reconcile", [("full", False), ("incremental", True)])
def test_empty_bronze_produces_empty_silver(warehouse, mode, reconcile):
    report = run_silver(warehouse, mode, WEEK_1, reconcile=reconcile)
    assert sum(report.records_read.values()) == 0
    assert sum(report.table_rows.values()) == report.table_rows["dim_dates"]


def test_merge_writes_only_changed_partitions(warehouse, any_size):
    table = warehouse.silver(STAFFING)
    merge(
        warehouse,
        make_staffing_row(None, None, "1", WEEK_1),
        make_staffing_row("newer", WORK_DATE, "1", WEEK_3),
    )
    week_3_files = list_data_files(table, WEEK_3)

    incoming_rows = [
        make_staffing_row(provider_id, provider_id and WORK_DATE, "2", WEEK_2)
        for provider_id in (None, "newer", "new")
    ]
    changes_df = merge(warehouse, *incoming_rows)
    assert_rows_equal(
        changes_df.drop("work_date"), [(None, "updated"), ("new", "inserted")]
    )
    expected = [(None, 2.0, WEEK_2), ("new", 2.0, WEEK_2), ("newer", 1.0, WEEK_3)]
    assert_rows_equal(read_staffing_fact(warehouse), expected)
    assert table.partitions() == [WEEK_2, WEEK_3]
    assert week_3_files < list_data_files(table)

    files = list_data_files(table)
    assert merge(warehouse, *incoming_rows).isEmpty()
    assert merge(warehouse).isEmpty()
    assert list_data_files(table) == files

    merge(warehouse, make_staffing_row("added", WORK_DATE, "3", WEEK_3))
    assert files < list_data_files(table)


@pytest.mark.parametrize(
    "stop", [(Journal, "note"), (storage, "move"), (Table, "repair", 2)]
)
@pytest.mark.parametrize("incoming", ["a", "c"], ids=["rewrite", "append"])
def test_retried_merge_does_not_lose_or_duplicate_keys(warehouse, stop, incoming):
    merge(
        warehouse,
        make_staffing_row("a", WORK_DATE, "1"),
        make_staffing_row("b", WORK_DATE, "1"),
    )
    with stopped_at(*stop):
        merge(warehouse, make_staffing_row(incoming, WORK_DATE, "2", WEEK_2))
    merge(warehouse, make_staffing_row(incoming, WORK_DATE, "2", WEEK_2))
    unchanged_rows = [
        (provider_id, 1.0, WEEK_1) for provider_id in "ab" if provider_id != incoming
    ]
    assert_rows_equal(
        read_staffing_fact(warehouse), [*unchanged_rows, (incoming, 2.0, WEEK_2)]
    )


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.silver_table)
def test_out_of_order_merges_match_single_batch_clean(
    spark, warehouse, odd_export, dataset
):
    raw_df = ExportTables(spark, odd_export).bronze(dataset)
    for bucket in range(3):
        merge_into_silver(
            warehouse, dataset, raw_df.filter(f"pmod(hash(*), 3) = {bucket}")
        )
    assert_rows_equal(
        warehouse.silver(dataset).read().drop("updated_at"), clean(raw_df, dataset)
    )
