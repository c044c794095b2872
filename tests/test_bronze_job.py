"""Tests for loading landing files into the bronze layer."""

from __future__ import annotations

from datetime import datetime

import pytest

from rosterlake.datasets import CLAIMS, STAFFING
from rosterlake.jobs.bronze import run_bronze
from rosterlake.jobs.silver import run_silver
from tests.builders import WEEK_1, WEEK_2, WEEK_3, list_data_files, land_file
from tests.comparison import assert_rows_equal

FIRST_LOAD = datetime(2024, 8, 5, 6, 30)
SECOND_LOAD = datetime(2024, 8, 12, 6, 30)


def write_staffing_file(warehouse, ingest_date, *provider_ids):
    land_file(
        warehouse.config.landing_dir,
        STAFFING,
        ingest_date,
        "\n".join(["PROVNUM", *provider_ids]),
    )


def read_bronze_staffing(warehouse):
    return (
        warehouse.bronze(STAFFING).read().select("provnum", "ingest_date", "loaded_at")
    )


def test_full_load_ignores_start_date_and_overwrites_on_rerun(warehouse):
    write_staffing_file(warehouse, WEEK_1, "007", "007")
    land_file(warehouse.config.landing_dir, CLAIMS, WEEK_2, "State\nXA")
    for run_time in (FIRST_LOAD, SECOND_LOAD):
        report = run_bronze(
            warehouse, "full", WEEK_3, job_name="weekly", run_time=run_time
        )
        assert_rows_equal(
            read_bronze_staffing(warehouse), [("007", WEEK_1, run_time)] * 2
        )
    counts = {"daily_staffing_raw": 2, "providers_raw": 0, "claims_raw": 1}
    assert (report.job_name, report.records_read, report.table_rows) == (
        "weekly",
        counts,
        counts,
    )


def test_incremental_load_overwrites_only_partitions_with_new_records(warehouse):
    for ingest_date in (WEEK_1, WEEK_2, WEEK_3):
        write_staffing_file(warehouse, ingest_date, "old")
    run_bronze(warehouse, "full", run_time=FIRST_LOAD)
    table = warehouse.bronze(STAFFING)
    unchanged_files = list_data_files(table, WEEK_1) | list_data_files(table, WEEK_3)

    write_staffing_file(warehouse, WEEK_1, "too early")
    write_staffing_file(warehouse, WEEK_2, "new")
    write_staffing_file(warehouse, WEEK_3)
    report = run_bronze(warehouse, "incremental", WEEK_2, run_time=SECOND_LOAD)

    unchanged_rows = [("old", WEEK_1, FIRST_LOAD), ("old", WEEK_3, FIRST_LOAD)]
    assert_rows_equal(
        read_bronze_staffing(warehouse), [*unchanged_rows, ("new", WEEK_2, SECOND_LOAD)]
    )
    assert unchanged_files < list_data_files(table)
    assert report.partitions_written[table.name] == [WEEK_2]
    assert (report.records_read[table.name], report.table_rows[table.name]) == (1, 3)


@pytest.mark.parametrize(
    "sample, least, most", [("TRUE", 370, 630), ("false", 10_000, 10_000)]
)
def test_sampling_keeps_about_five_percent_of_records(warehouse, sample, least, most):
    write_staffing_file(warehouse, WEEK_1, *map(str, range(10_000)))
    report = run_bronze(warehouse, "full", sample=sample)
    loaded_ids = [row.provnum for row in read_bronze_staffing(warehouse).collect()]
    assert report.records_read[STAFFING.bronze_table] == 10_000
    assert least <= len(set(loaded_ids)) == len(loaded_ids) <= most


@pytest.mark.parametrize("job", [run_bronze, run_silver])
def test_rejects_invalid_arguments_before_writing(warehouse, job):
    write_staffing_file(warehouse, WEEK_1, "a")
    with pytest.raises(ValueError, match="weekly"):
        job(warehouse, "weekly", WEEK_1)
    with pytest.raises(ValueError, match="start date"):
        job(warehouse, "incremental")
    assert not list_data_files(warehouse.bronze(STAFFING)) | list_data_files(
        warehouse.dates
    )
