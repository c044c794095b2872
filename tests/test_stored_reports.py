"""Tests that reports return the same results from warehouse tables as from an export."""

from __future__ import annotations

from datetime import date

import pytest

from rosterlake.cli import reports
from rosterlake.datasets import DATASETS
from rosterlake.inputs import ExportTables
from rosterlake.jobs.gold import run_gold
from rosterlake.jobs.setup import create_tables
from rosterlake.jobs.silver import run_silver
from rosterlake.sources.files import write_files
from rosterlake.warehouse import Warehouse
from tests.comparison import assert_rows_equal, physical_plan


@pytest.fixture(scope="module")
def built(spark, odd_export) -> Warehouse:
    export = ExportTables(spark, odd_export)
    warehouse = Warehouse.scratch(spark)
    create_tables(warehouse)
    write_files(export.table("landing_files"), warehouse.config.landing_dir).collect()
    for dataset in DATASETS:
        warehouse.bronze(dataset).append(export.bronze(dataset))
    run_silver(warehouse, "full")
    run_gold(warehouse)
    return warehouse


@pytest.mark.parametrize(
    "name, reads_bronze",
    [
        ("clean_claims", False),
        ("reporting_gaps", False),
        ("chain_scorecard", False),
        ("ownership_bar_totals", False),
        ("gold_revision_impact", True),
        ("landing_load_backlog", True),
    ],
)
def test_warehouse_report_matches_export_report(
    spark, built, odd_export, name, reads_bronze
):
    report_df = reports()[name](spark, built)
    assert (built.bronze_db.name in physical_plan(report_df)) is reads_bronze
    assert_rows_equal(report_df, reports()[name](spark, odd_export))


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_filter_options",
        "agg_daily_metrics",
        "agg_state_metrics",
        "daily_trend_lines",
        "weekday_box_stats",
        "state_bar_ranking",
    ],
)
def test_summary_reports_do_not_read_provider_days(
    spark, built, odd_export, monkeypatch, name
):
    monkeypatch.delattr(Warehouse, "provider_days")
    assert_rows_equal(reports()[name](spark, built), reports()[name](spark, odd_export))


def test_forecast_covers_last_two_weeks_of_period(spark, built):
    dates_df = reports()["rn_hours_forecast"](spark, built).select("date").distinct()
    assert_rows_equal(dates_df, [(date(2024, 6, day),) for day in range(17, 31)])


def test_drive_report_requires_export(spark, built):
    with pytest.raises(ValueError, match="export"):
        reports()["nested_folder_files"](spark, built)
