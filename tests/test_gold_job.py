"""Tests for refreshing gold tables, publishing them as views, and querying them."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from rosterlake import storage
from rosterlake.datasets import DATASETS, STAFFING
from rosterlake.inputs import ExportTables
from rosterlake.jobs import gold
from rosterlake.jobs.setup import create_tables, open_warehouse
from rosterlake.jobs.silver import run_silver
from rosterlake.plans.gold import build_provider_days_from_bronze
from rosterlake.storage import materialize
from rosterlake.warehouse import Warehouse
from tests.builders import (
    WEEK_2,
    bronze_rows,
    list_data_files,
    seed_bronze,
    make_staffing_row,
    stopped_at,
)
from tests.comparison import assert_rows_equal

PROVIDER_STATES = {"a": "XA", "b": "X'B", "stateless": None, "newcomer": "XC"}
INITIAL_ROWS = [
    make_staffing_row(name, f"2024040{day}", str(day))
    for name in list(PROVIDER_STATES)[:3]
    for day in (1, 2, 4)
]
INCREMENTAL_ROWS = [
    make_staffing_row("a", "20240402", "50", WEEK_2),
    make_staffing_row("a", "20240403", "7", WEEK_2),
    make_staffing_row("a", "20240404", "4", WEEK_2),
    make_staffing_row("stateless", "20240402", None, WEEK_2),
    make_staffing_row("newcomer", "20240403", "9", WEEK_2),
    make_staffing_row("unregistered", "20240403", "9", WEEK_2),
    make_staffing_row("b", "20240401", "99", date(2024, 6, 24)),
]


def build_warehouse(spark, **settings) -> Warehouse:
    warehouse = Warehouse.scratch(spark, **settings)
    create_tables(warehouse)
    seed_bronze(warehouse, INITIAL_ROWS, **PROVIDER_STATES)
    run_silver(warehouse, "full")
    gold.run_gold(warehouse)
    return warehouse


def list_gold_files(warehouse):
    return set(Path(warehouse.gold_db.location).rglob("*.parquet"))


def assert_gold_reflects_bronze(warehouse):
    bronze_dfs = (warehouse.bronze(dataset).read() for dataset in DATASETS)
    expected_df = materialize(build_provider_days_from_bronze(*bronze_dfs))
    assert_rows_equal(
        warehouse.provider_days.read().select(*expected_df.columns), expected_df
    )
    for name, build_summary in gold.SUMMARY_BUILDERS.items():
        assert_rows_equal(
            warehouse.gold_db.table(name).read(), build_summary(expected_df)
        )


@pytest.mark.parametrize("by_date", [False, True])
def test_refresh_matches_full_build_and_is_idempotent(spark, by_date):
    warehouse = build_warehouse(spark, partition_gold_by_date=by_date)
    unaffected_files = list_data_files(warehouse.provider_days, date(2024, 4, 1))
    seed_bronze(warehouse, INCREMENTAL_ROWS)

    change_counts_df = gold.refresh_gold(
        warehouse, bronze_rows(spark, STAFFING, INCREMENTAL_ROWS)
    )
    assert_rows_equal(
        change_counts_df, [("a", 1, 2), ("stateless", 0, 1), ("newcomer", 1, 0)]
    )
    assert_gold_reflects_bronze(warehouse)
    gold_files = list_gold_files(warehouse)
    assert bool(unaffected_files & gold_files) is by_date
    assert all(file.name.endswith(".snappy.parquet") for file in gold_files)

    assert gold.refresh_gold(
        warehouse, bronze_rows(spark, STAFFING, INCREMENTAL_ROWS)
    ).isEmpty()
    assert list_gold_files(warehouse) == gold_files


def test_interrupted_refresh_recovers_on_retry(spark, as_if_large):
    warehouse = build_warehouse(spark)
    seed_bronze(warehouse, INCREMENTAL_ROWS)
    for step in ("replace_keys", "_refresh_summaries"):
        with stopped_at(gold, step):
            gold.refresh_gold(warehouse, bronze_rows(spark, STAFFING, INCREMENTAL_ROWS))
    gold.refresh_gold(warehouse, bronze_rows(spark, STAFFING, INCREMENTAL_ROWS))
    assert_gold_reflects_bronze(warehouse)


def test_audited_rebuild_publishes_all_tables_or_none(spark):
    warehouse = build_warehouse(spark)
    gold_files = list_gold_files(warehouse)
    seed_bronze(warehouse, INCREMENTAL_ROWS)
    run_silver(warehouse, "incremental", WEEK_2)
    assert gold.run_gold_audited(warehouse) == ("rejected", 3)

    run_silver(warehouse, "full")
    checks = {
        "agg_state_metrics": lambda df: df.filter("isnull(assert_true(state > ''))")
    }
    assert gold.run_gold_audited(warehouse, checks) == ("failed", None)
    assert list_gold_files(warehouse) == gold_files
    assert warehouse.provider_days.read().count() == len(INITIAL_ROWS)

    with stopped_at(storage, "move", call=4):
        gold.run_gold_audited(warehouse)
    assert gold.run_gold_audited(warehouse, checks).outcome == "failed"
    assert_gold_reflects_bronze(warehouse)


def test_views_reflect_silver_without_writing_files(spark):
    warehouse = build_warehouse(spark, gold_as_views=True)
    assert warehouse.provider_days.read().count() == len(INITIAL_ROWS)
    seed_bronze(warehouse, INCREMENTAL_ROWS, unregistered="XD")
    run_silver(warehouse, "full")
    assert_gold_reflects_bronze(warehouse)
    assert not list_gold_files(warehouse)


@pytest.mark.parametrize("rows", [0, 5])
def test_open_warehouse_registers_existing_partitioned_table(spark, odd_export, rows):
    warehouse = Warehouse.scratch(spark, partition_gold_by_date=True)
    gold.write_provider_days(
        warehouse, ExportTables(spark, odd_export).provider_days().limit(rows)
    )
    dtypes = warehouse.provider_days.read().dtypes
    partitions = warehouse.provider_days.partitions()
    spark.sql(f"DROP TABLE {warehouse.provider_days.identifier}")

    table = open_warehouse(spark, warehouse.config).provider_days
    assert (table.read().dtypes, table.partitions(), table.read().count()) == (
        dtypes,
        partitions,
        rows,
    )


def test_query_binds_parameters_safely_and_preserves_current_database(spark):
    warehouse = build_warehouse(spark)
    query = "SELECT provider_id FROM agg_provider_metrics WHERE state = :state"
    assert_rows_equal(warehouse.query(query, {"state": "X'B"}), [("b",)])
    assert_rows_equal(warehouse.query(query, {"state": "' OR '' = '"}), [])
    with pytest.raises(Exception, match="no_such_table"):
        warehouse.query("SELECT * FROM no_such_table")
    assert spark.catalog.currentDatabase() == "default"
