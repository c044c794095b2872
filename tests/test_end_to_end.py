"""End-to-end tests from the shared drive to the gold tables, via the Python API and the CLI."""

from __future__ import annotations

import uuid
from datetime import date, datetime

import pytest

from rosterlake import cli
from rosterlake.datasets import STAFFING
from rosterlake.jobs import end_to_end
from rosterlake.sources.drive import FEED_OPTIONS
from rosterlake.warehouse import Warehouse, WarehouseConfig
from tests.builders import (
    make_drive_file,
    make_change_feed_df,
    land_file,
    make_listing_df,
    make_change_event,
    stopped_at,
)
from tests.comparison import assert_rows_equal

FIRST_RUN = datetime(2024, 8, 5, 6)
SECOND_RUN = datetime(2024, 8, 12, 6)
PROVIDER_ID_HEADER = "CMS Certification Number (CCN)"
# Synthetic source files. The second staffing file corrects one day and adds another.
INITIAL_STAFFING_CSV = (
    "PROVNUM,WorkDate,MDScensus,Hrs_RN\n01,20240401,10,1\n01,20240402,10,2"
)
UPDATED_STAFFING_CSV = (
    "PROVNUM,WorkDate,MDScensus,Hrs_RN\n01,20240402,10,20\n01,20240403,10,300"
)
INITIAL_FILES = [
    make_drive_file("1", "provider_info.csv", f"{PROVIDER_ID_HEADER},State\n01,XA"),
    make_drive_file(
        "2", "claims_quality_measures.csv", f"{PROVIDER_ID_HEADER},Measure Code\n01,521"
    ),
    make_drive_file("3", "daily_nurse_staffing.csv", INITIAL_STAFFING_CSV),
]
UPDATED_FILE = INITIAL_FILES[2] | {"content": UPDATED_STAFFING_CSV}
CHANGE_EVENT = make_change_event(UPDATED_FILE, datetime(2024, 8, 9))


def test_incremental_run_recovers_from_failure_before_each_stage(spark):
    warehouse = Warehouse.scratch(spark)
    end_to_end.run_end_to_end(
        warehouse,
        make_listing_df(spark, *INITIAL_FILES),
        None,
        "full",
        ingest_time=FIRST_RUN,
    )

    def run_incremental():
        drive_inputs = make_listing_df(spark, UPDATED_FILE), make_change_feed_df(
            spark, CHANGE_EVENT
        )
        end_to_end.run_end_to_end(
            warehouse,
            *drive_inputs,
            "incremental",
            date(2024, 8, 6),
            ingest_time=SECOND_RUN,
        )

    def get_total_rn_hours():
        return warehouse.query("SELECT total_rn_hours FROM agg_state_metrics").first()[
            0
        ]

    for stage in ("run_bronze", "run_silver", "run_gold"):
        with stopped_at(end_to_end, stage):
            run_incremental()
        assert get_total_rn_hours() == 3
    run_incremental()
    assert get_total_rn_hours() == 321
    assert warehouse.bronze(STAFFING).read().count() == 4


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that unregisters tables after each command to simulate no metastore."""
    databases = {
        f"{layer}_db": f"db_{uuid.uuid4().hex}"
        for layer in ("bronze", "silver", "gold")
    }
    settings = {"root": tmp_path, **databases}
    config_path = tmp_path / "warehouse.toml"
    config_path.write_text(
        "".join(f'{name} = "{value}"\n' for name, value in settings.items())
    )

    def run_command(*args):
        cli.main(["--config", str(config_path), *map(str, args)])
        for database in Warehouse(
            spark, WarehouseConfig.load(config_path)
        ).layers.values():
            for name in database.table_names():
                spark.sql(f"DROP TABLE {database.table(name).identifier}")

    return run_command


def test_batch_commands(spark, tmp_path, command, capsys):
    listing_path = tmp_path / "files"
    make_listing_df(spark, *INITIAL_FILES).write.parquet(str(listing_path))
    command(
        "ingest", "--files", listing_path, "--full-refresh", "--run-time", FIRST_RUN
    )
    command("validate")
    assert capsys.readouterr().out.count("schema_drift") == 3

    command("bronze", "--mode", "incremental", "--start-date", "2024-08-05")
    command("silver", "--mode", "full")
    command("gold")
    query = "SELECT rn_hours FROM agg_daily_metrics WHERE date = :day"
    command("sql", query, "--param", "day=2024-04-02", "--output", tmp_path / "answer")
    assert_rows_equal(spark.read.parquet(str(tmp_path / "answer")), [(2.0,)])

    command("report", "state_bar_ranking", "--output", tmp_path / "bars")
    assert_rows_equal(spark.read.parquet(str(tmp_path / "bars")), [("XA", 0.15, 1)])

    command(
        "dashboard", "--states", "XA", "--weekdays-only", "--output", tmp_path / "page"
    )
    assert len(list((tmp_path / "page").iterdir())) == 10
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "page/dashboard_kpis")),
        [(20, 3.0, 0.15, None)],
    )

    land_file(tmp_path / "landing", STAFFING, SECOND_RUN.date(), UPDATED_STAFFING_CSV)
    command("bronze", "--mode", "incremental", "--start-date", "2024-08-12")
    for subcommand in ("refresh", "merge"):
        command(subcommand, "--start-date", "2024-08-12")
    command("archive", "--before", "2024-09-01")
    command("repair", "--output", tmp_path / "drift")
    assert spark.read.parquet(str(tmp_path / "drift")).isEmpty()
    command("dashboard", "--output", tmp_path / "all")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "all/dashboard_kpis")),
        [(30, 321.0, 10.7, None)],
    )


def test_stream_commands_after_full_run(spark, tmp_path, command):
    initial_path, updated_path, changes_path = (
        str(tmp_path / name) for name in ("first", "second", "changes")
    )
    make_listing_df(spark, *INITIAL_FILES[:2]).write.parquet(initial_path)
    make_listing_df(spark, UPDATED_FILE).write.parquet(updated_path)
    make_change_feed_df(spark, CHANGE_EVENT).write.options(**FEED_OPTIONS).json(
        changes_path
    )
    command("run", "--mode", "full", "--files", initial_path)
    land_file(tmp_path / "landing", STAFFING, FIRST_RUN.date(), INITIAL_STAFFING_CSV)

    command("stream", "ingest", "--files", updated_path, "--changes", changes_path)
    for stage in ("bronze", "silver", "totals"):
        command("stream", stage)
    query = "SELECT day(date), rn_hours FROM agg_state_daily_metrics"
    command("sql", query, "--output", tmp_path / "answer")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "answer")), [(1, 1.0), (2, 20.0), (3, 300.0)]
    )


def test_warehouse_is_required_for_jobs_but_not_reports(spark, odd_export, capsys):
    cli.main(["report", "approx_key_growth", "--export", odd_export])
    assert "provider_days_so_far" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["gold"])
