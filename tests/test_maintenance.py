"""Tests for archiving old bronze rows and repairing a fact table that has drifted from bronze."""

from __future__ import annotations

from datetime import date

from rosterlake import storage
from rosterlake.datasets import STAFFING
from rosterlake.jobs.maintenance import (
    archive_history,
    compute_archive_totals,
    repair_fact_table,
)
from rosterlake.plans.silver import clean, typed
from rosterlake.warehouse.merge import with_updated_at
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

DAY, WEEK_0 = "20240401", date(2024, 6, 24)


def test_interrupted_archive_does_not_lose_or_duplicate_rows(warehouse):
    bronze_table = warehouse.bronze(STAFFING)
    archive_table = warehouse.archive(STAFFING)
    seed_bronze(
        warehouse,
        [
            make_staffing_row("only", DAY, "5", WEEK_0),
            make_staffing_row("a", DAY, "1", WEEK_1),
            make_staffing_row(None, "?", "1", WEEK_1),
            *(
                make_staffing_row("a", DAY, hours, WEEK_2)
                for hours in ("2", "2", "2.0")
            ),
            make_staffing_row(None, None, "4", WEEK_2),
            *[make_staffing_row("a", DAY, "3", WEEK_3)] * 2,
        ],
    )
    original_rows = bronze_table.read().collect()
    silver_rows = clean(bronze_table.read(), STAFFING).collect()
    unaffected_files = list_data_files(bronze_table, WEEK_0) | list_data_files(
        bronze_table, WEEK_3
    )

    with stopped_at(storage, "move", call=4):
        archive_history(warehouse, WEEK_3)
    archive_history(warehouse, WEEK_3)

    assert_rows_equal(bronze_table.read().union(archive_table.read()), original_rows)
    assert_rows_equal(clean(bronze_table.read(), STAFFING), silver_rows)
    assert_rows_equal(
        compute_archive_totals(warehouse).drop("table_name"),
        [
            (WEEK_0, 1, 0, 5.0),
            (WEEK_1, 0, 2, None),
            (WEEK_2, 2, 2, 6.0),
            (WEEK_3, 2, 0, 6.0),
        ],
    )
    assert bronze_table.partitions() == [WEEK_0, WEEK_2, WEEK_3]
    assert unaffected_files < list_data_files(bronze_table)


def test_archive_moves_rows_without_shuffle(warehouse, written_plans):
    seed_bronze(
        warehouse,
        [make_staffing_row("a", DAY, hours, WEEK_1) for hours in ("9", "10", "10")],
    )
    archive_history(warehouse, WEEK_2)
    expected_hours_by_table = {
        warehouse.bronze(STAFFING): ["10"],
        warehouse.archive(STAFFING): ["9", "10"],
    }
    for table, hours in expected_hours_by_table.items():
        assert_rows_equal(table.read().select("hrs_rn"), list(zip(hours)))
        plan = written_plans[table.name]
        assert plan.count("Exchange") == plan.count("BroadcastExchange")


def test_repair_rewrites_only_drifted_partitions(spark, warehouse):
    fact_table = warehouse.silver(STAFFING)
    corrected = make_staffing_row("a", DAY, "3", WEEK_3)
    stale = make_staffing_row("a", DAY, "0", WEEK_0)
    missing = make_staffing_row(None, None, None, WEEK_1)
    duplicated = make_staffing_row("twice", DAY, "2", WEEK_2)
    conflicting, modified = (
        make_staffing_row(name, DAY, "2", WEEK_2) for name in ("rival", "b")
    )
    seed_bronze(
        warehouse, [corrected, stale, missing, duplicated, conflicting, modified]
    )
    invalid_rows = [
        make_staffing_row(name, DAY, None, WEEK_2) for name in ("b", "rival", "ghost")
    ]
    drifted_df = bronze_rows(
        spark,
        STAFFING,
        [corrected, stale, duplicated, duplicated, conflicting, *invalid_rows],
    )
    fact_table.overwrite(with_updated_at(typed(drifted_df, STAFFING)))
    unaffected_files = list_data_files(fact_table, WEEK_3)

    assert_rows_equal(
        repair_fact_table(warehouse).select("action", "provider_id", "ingest_date"),
        [
            ("removed", "a", WEEK_0),
            *(("removed", name, WEEK_2) for name in ("b", "rival", "ghost")),
            ("added", None, WEEK_1),
            ("added", "b", WEEK_2),
        ],
    )
    assert_rows_equal(
        fact_table.read().drop("updated_at"),
        clean(warehouse.bronze(STAFFING).read(), STAFFING),
    )
    assert fact_table.partitions() == [WEEK_1, WEEK_2, WEEK_3]
    files_after_repair = list_data_files(fact_table)
    assert unaffected_files < files_after_repair
    assert repair_fact_table(warehouse).isEmpty()
    assert list_data_files(fact_table) == files_after_repair
