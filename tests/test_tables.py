"""Tests for catalog tables: creation, writes by column name, partition overwrites and recovery."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from rosterlake import storage
from rosterlake.datasets import STAFFING
from rosterlake.jobs.setup import create_tables
from rosterlake.operators.reshape import create_local_dataframe
from rosterlake.sources.dates import Period
from rosterlake.warehouse import Table, Warehouse, WarehouseConfig, inventory
from rosterlake.warehouse.journal import Journal
from tests.builders import (
    WEEK_1,
    WEEK_2,
    WEEK_3,
    bronze_rows,
    list_data_files,
    make_staffing_row,
    stopped_at,
)
from tests.comparison import assert_rows_equal

SCHEMA = "name string, note string, ingest_date date"
EXISTING_ROWS = [("a", "old", WEEK_1), ("b", "old", WEEK_2), ("c", "old", WEEK_3)]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    database = Warehouse.scratch(
        spark, warehouse_dir=str(tmp_path / "it's 100%")
    ).silver_db
    database.create()
    notes_table = database.table("notes", "ingest_date")
    notes_table.create_as(create_local_dataframe(spark, EXISTING_ROWS, SCHEMA))
    return notes_table


def test_overwrite_resolves_columns_by_name(spark, table):
    df = create_local_dataframe(spark, EXISTING_ROWS[:1], SCHEMA)
    table.overwrite(df.select(*reversed(df.columns)))
    assert_rows_equal(table.read(), EXISTING_ROWS[:1])
    assert table.partitions() == [WEEK_1]
    with pytest.raises(ValueError, match="note"):
        table.overwrite(df.drop("note"))


def test_partition_overwrite_preserves_files_in_other_partitions(spark, table):
    other_partition_files = list_data_files(table, WEEK_1) | list_data_files(
        table, WEEK_3
    )
    table.overwrite_partitions(
        create_local_dataframe(spark, [("d", "new", WEEK_2)], SCHEMA)
    )
    table.overwrite_partitions(create_local_dataframe(spark, [], SCHEMA))
    assert_rows_equal(
        table.read(), [EXISTING_ROWS[0], ("d", "new", WEEK_2), EXISTING_ROWS[2]]
    )
    assert other_partition_files < list_data_files(table)


@pytest.mark.parametrize(
    "owner, step, call",
    [
        (Journal, "note", 1),
        *((storage, "move", n) for n in (1, 2, 3)),
        (Table, "repair", 1),
    ],
)
def test_interrupted_rewrite_is_atomic_after_recovery(table, owner, step, call):
    moved_df = table.read([WEEK_1, WEEK_2]).selectExpr(
        "name", "note", f"DATE '{WEEK_2}' ingest_date"
    )
    with stopped_at(owner, step, call):
        table.rewrite(moved_df, [WEEK_1, WEEK_2])
    staged_files = {
        file.name
        for file in Path(table.database.location, "_staging").rglob("*.parquet")
    }
    table.recover()
    expected = (
        EXISTING_ROWS if step == "note" else [("a", "old", WEEK_2), *EXISTING_ROWS[1:]]
    )
    assert_rows_equal(table.read(), expected)
    assert table.partitions() == sorted({row[2] for row in expected})
    assert staged_files <= {file.name for file in list_data_files(table)}
    assert table.replaced_since("")[1] == (
        set() if step == "note" else {WEEK_1, WEEK_2}
    )


def test_unpartitioned_table_recovers_from_missing_directory(table):
    unpartitioned_table = table.database.table("flat")
    unpartitioned_table.create_as(table.read())
    with stopped_at(storage, "move", call=2):
        unpartitioned_table.rewrite(unpartitioned_table.read().filter("name != 'a'"))
    unpartitioned_table.declare(SCHEMA)
    unpartitioned_table.recover()
    assert_rows_equal(unpartitioned_table.read(), EXISTING_ROWS[1:])


@pytest.mark.parametrize(
    "write", ["create_as", "overwrite", "overwrite_partitions", "append"]
)
def test_failed_write_leaves_table_unchanged(table, write):
    failing_expr = expr("if(name = 'c', raise_error('broken'), 'new')")
    failing_df = table.read().withColumn("note", failing_expr)
    with pytest.raises(Exception, match="broken"):
        getattr(table, write)(failing_df)
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_append_does_not_commit_orphaned_task_output(spark, table):
    new_df = create_local_dataframe(spark, [("d", "new", WEEK_1)], SCHEMA)
    orphaned_task_dir = f"{table.location}/_temporary/0/task_202407010600_0001_m_000000"
    new_df.write.parquet(orphaned_task_dir, partitionBy="ingest_date")
    table.append(new_df)
    assert_rows_equal(table.read(), [*EXISTING_ROWS, ("d", "new", WEEK_1)])


def test_tables_and_views_replace_each_other(spark, table):
    table.create_view("SELECT 1 AS one")
    assert_rows_equal(table.read(), [(1,)])
    table.create_as(create_local_dataframe(spark, EXISTING_ROWS[:2], SCHEMA))
    assert_rows_equal(table.read(), EXISTING_ROWS[:2])


def test_repair_registers_externally_written_partitions(spark, table):
    new_ingest_date = date(2024, 8, 5)
    new_df = create_local_dataframe(
        spark, [("d", "x"), ("d", "x"), (None, "x")], "name string, note string"
    )
    new_df.write.parquet(f"{table.location}/ingest_date={new_ingest_date}")
    new_df.write.parquet(f"{table.location}/ingest_date=2024-02-30")
    files = list_data_files(table)
    assert table.read().count() == len(EXISTING_ROWS)
    for is_new in (True, False):
        existing_partition_stats = [(row[2], False, 1, 1) for row in EXISTING_ROWS]
        assert_rows_equal(
            inventory.repair_and_report(table, "name"),
            [*existing_partition_stats, (new_ingest_date, is_new, 3, 1)],
        )
    assert list_data_files(table) == files


def test_setup_registers_existing_files_and_is_idempotent(spark):
    warehouse = Warehouse.scratch(spark)
    bronze_table = warehouse.bronze(STAFFING)
    df = bronze_rows(spark, STAFFING, [make_staffing_row("a", "20240401", None)] * 2)
    df.write.parquet(bronze_table.location, partitionBy="ingest_date")
    df.createOrReplaceTempView("not_in_any_database")
    files = list_data_files(bronze_table)
    create_tables(warehouse)
    create_tables(warehouse)

    assert list_data_files(bronze_table) == files
    counts_df = inventory.row_counts(warehouse.layers).select("layer", "row_count")
    assert_rows_equal(
        counts_df, [("bronze", 2), *[("bronze", 0)] * 2, *[("silver", 0)] * 4]
    )
    column_profiles = inventory.profile_catalog_columns(
        {"bronze": warehouse.bronze_db}
    ).collect()
    assert {
        row[2:] for row in column_profiles if row.table_name == bronze_table.name
    } > {
        ("hrs_rn", "string", False, 0),
        ("loaded_at", "timestamp", False, 2),
        ("ingest_date", "date", True, 2),
    }


def test_loads_config_from_toml(tmp_path):
    config_file = tmp_path / "warehouse.toml"
    config_file.write_text(
        'root = "/lake"\nlanding_dir = "/drops"\ngold_db = "reports"\n'
        "period = { start = 2024-07-01, end = 2024-07-08 }\n"
    )
    assert WarehouseConfig.load(str(config_file)) == WarehouseConfig(
        "/lake/warehouse",
        "/drops",
        "/lake/state",
        gold_db="reports",
        period=Period(WEEK_1, WEEK_2),
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path, configure):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure(storage.CHECKPOINT_SETTING, str(tmp_path))
    materialized_df = storage.materialize(spark.range(3))
    assert list(tmp_path.glob("*/rdd-*"))
    assert materialized_df.count() == 3
    assert Path(storage.scratch_path(spark, "trial")).parent == tmp_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_local_temp_dir_rejects_cluster_master(master):
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage._local_temp_dir(master)
