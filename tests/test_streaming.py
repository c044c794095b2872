"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from rosterlake import storage
from rosterlake.datasets import CLAIMS, PROVIDERS, STAFFING
from rosterlake.inputs import ExportTables
from rosterlake.jobs.bronze import run_bronze
from rosterlake.jobs.silver import run_silver
from rosterlake.plans import gold
from rosterlake.sources.drive import FEED_OPTIONS
from rosterlake.storage import materialize
from rosterlake.streaming import end_to_end, ingest, silver
from rosterlake.streaming.bronze import start_bronze_load
from rosterlake.streaming.end_to_end import start_end_to_end
from rosterlake.streaming.runner import await_all
from rosterlake.streaming.silver import start_silver_upsert, with_seen_dates
from rosterlake.streaming.totals import start_state_totals, state_totals_table
from rosterlake.warehouse import Table
from tests.builders import (
    WEEK_1,
    WEEK_2,
    WEEK_3,
    bronze_rows,
    list_data_files,
    make_drive_file,
    make_change_feed_df,
    seed_bronze,
    land_file,
    read_landed_texts,
    make_listing_df,
    make_change_event,
    provider,
    make_staffing_row,
    stopped_at,
)
from tests.comparison import assert_rows_equal
from tests.test_landing import write_landing_files


def test_ingest_keeps_latest_event_per_path_regardless_of_arrival_order(
    spark, warehouse, tmp_path
):
    files = {
        file_id: make_drive_file(file_id, "same.csv", file_id) for file_id in "abc"
    }
    noon = datetime(2024, 7, 1, 12)

    def ingest_events(*events):
        make_change_feed_df(spark, *events).write.options(**FEED_OPTIONS).json(
            str(tmp_path), mode="append"
        )
        listing_df = make_listing_df(spark, *files.values())
        await_all(
            ingest.start_change_feed_ingest(
                warehouse, str(tmp_path), lambda: listing_df
            )
        )
        return read_landed_texts(warehouse)[
            "raw/same.csv/ingest_date=2024-07-01/same.csv"
        ]

    with stopped_at(ingest, "land"):
        ingest_events(make_change_event(files["a"], noon))
    assert ingest_events() == "a"
    assert ingest_events(make_change_event(files["c"], noon.replace(hour=11))) == "a"
    assert (
        ingest_events(
            make_change_event(files["b"], noon),
            make_change_event(files["c"], noon.replace(day=8)),
        )
        == "b"
    )
    landed_df = ingest.read_landed_files(warehouse).select("ingest_date", "file_id")
    assert_rows_equal(landed_df, [(WEEK_1, "b"), (WEEK_2, "c")])


@pytest.mark.parametrize(
    "step, call", [("append", 1), ("repair", 2)], ids=["unwritten", "written"]
)
def test_each_landed_file_is_loaded_exactly_once(warehouse, step, call):
    landing_dir = warehouse.config.landing_dir
    table = warehouse.bronze(STAFFING)

    def load_bronze():
        await_all(start_bronze_load(warehouse, STAFFING, files_per_batch=1))

    land_file(landing_dir, STAFFING, WEEK_1, "PROVNUM,STATE\na,XA\na,XA")
    load_bronze()
    backdated_file = land_file(
        landing_dir, STAFFING, WEEK_1, "STATE,PROVNUM\nXB,b", "it's [2] 50% é.csv"
    )
    os.utime(backdated_file, (1, 1))
    land_file(landing_dir, STAFFING, WEEK_2, "PROVNUM\nc")
    land_file(landing_dir, STAFFING, "2024-02-30", "PROVNUM\nundated")
    land_file(landing_dir, STAFFING, "1899-12-31", "PROVNUM\nbefore all history")
    with stopped_at(Table, step, call):
        load_bronze()
    load_bronze()
    expected = [*[("a", "XA", WEEK_1)] * 2, ("b", "XB", WEEK_1), ("c", None, WEEK_2)]
    assert_rows_equal(table.read().select("provnum", "state", "ingest_date"), expected)

    files = list_data_files(table)
    load_bronze()
    assert list_data_files(table) == files


def test_stream_matches_batch_on_edge_case_files_and_detects_overwrites(warehouse):
    landing_dir = warehouse.config.landing_dir
    table = warehouse.bronze(CLAIMS)
    expected = [
        record
        for path, *record in write_landing_files(landing_dir)
        if not path.endswith("/plain")
    ]
    await_all(start_bronze_load(warehouse, CLAIMS))
    land_file(landing_dir, CLAIMS, WEEK_1, "", "plain")
    land_file(landing_dir, CLAIMS, WEEK_1, "State\nXC", "empty")
    await_all(start_bronze_load(warehouse, CLAIMS))
    actual_df = table.read().select("provider_name", "city_town", "state")
    assert_rows_equal(actual_df, [*expected, (None, None, "XC")])


@pytest.mark.parametrize("chained", [True, False], ids=["three streams", "one stream"])
def test_redelivered_file_replaces_original_in_all_layers(
    spark, warehouse, tmp_path, chained
):
    def ingest_file(records: str, day: int, hour: int):
        file = make_drive_file(
            f"{day} {hour}", f"{STAFFING.name}.csv", f"PROVNUM,Hrs_RN\n{records}"
        )
        feed_df = make_change_feed_df(
            spark, make_change_event(file, datetime(2024, 7, day, hour))
        )
        feed_df.write.options(**FEED_OPTIONS).json(str(tmp_path), mode="append")
        stream_args = (warehouse, str(tmp_path), lambda: make_listing_df(spark, file))
        if chained:
            await_all(ingest.start_change_feed_ingest(*stream_args))
            await_all(start_bronze_load(warehouse, STAFFING))
            await_all(start_silver_upsert(warehouse, STAFFING))
        else:
            with stopped_at(end_to_end, "reconcile_drops"):
                await_all(start_end_to_end(*stream_args))
            await_all(start_end_to_end(*stream_args))

    def read_fact():
        return (
            warehouse.silver(STAFFING)
            .read()
            .select("provider_id", "hrs_registered_nurses")
        )

    ingest_file("falls back,1", day=1, hour=9)
    ingest_file("falls back,8\ncorrected,8\nwithdrawn,8", day=8, hour=9)
    ingest_file("corrected,2", day=8, hour=10)
    streamed_rows = read_fact().collect()
    assert_rows_equal(read_fact(), [("falls back", 1.0), ("corrected", 2.0)])
    assert warehouse.bronze(STAFFING).read().count() == 2
    run_bronze(warehouse, "full")
    run_silver(warehouse, "full")
    assert_rows_equal(read_fact(), streamed_rows)


def test_missing_bronze_file_fails_unless_partition_was_replaced(spark, warehouse):
    bronze_table = warehouse.bronze(STAFFING)
    seed_bronze(warehouse, [make_staffing_row("lost", "20240401", "1")])
    with stopped_at(silver, "materialize"):
        await_all(start_silver_upsert(warehouse, STAFFING))
    list_data_files(bronze_table).pop().unlink()
    with pytest.raises(Exception, match="does not exist|not found"):
        await_all(start_silver_upsert(warehouse, STAFFING))

    bronze_table.overwrite_partitions(
        bronze_rows(spark, STAFFING, [make_staffing_row("reloaded", None, "1")])
    )
    await_all(start_silver_upsert(warehouse, STAFFING))
    assert_rows_equal(
        warehouse.silver(STAFFING).read().select("provider_id"), [("reloaded",)]
    )


def test_upsert_keeps_latest_version_regardless_of_arrival_order(warehouse):
    def seed_and_upsert(*rows):
        seed_bronze(warehouse, rows)
        await_all(start_silver_upsert(warehouse, STAFFING, files_per_batch=1))

    seed_and_upsert()
    seed_and_upsert(
        make_staffing_row("a", "20240401", "2", WEEK_2),
        make_staffing_row(None, None, "2", WEEK_2),
    )
    late_rows = [
        make_staffing_row("a", "20240401", "9", WEEK_1),
        make_staffing_row(None, "?", "1", WEEK_3),
    ]
    seed_bronze(warehouse, late_rows)
    with stopped_at(storage, "move"):
        seed_and_upsert()
    seed_and_upsert()
    fact_df = (
        warehouse.silver(STAFFING).read().select(*STAFFING.key, "hrs_registered_nurses")
    )
    assert_rows_equal(fact_df, [("a", date(2024, 4, 1), 2.0), (None, None, 1.0)])


def test_running_stream_detects_new_files_in_initially_empty_table(warehouse):
    query = start_silver_upsert(warehouse, CLAIMS, interval="200 milliseconds")
    try:
        query.processAllAvailable()
        seed_bronze(warehouse, [], a="XA")
        query.processAllAvailable()
    finally:
        query.stop()
    claims_df = warehouse.silver(CLAIMS).read().select("provider_id", "ingest_date")
    assert_rows_equal(claims_df, [("a", WEEK_1)])


def test_seen_dates_include_superseded_snapshots(spark, warehouse):
    reloaded_row = provider("a", "30", WEEK_2, loaded_at=datetime(2025, 1, 1))
    for rows in (
        [reloaded_row],
        [provider("a", "10", WEEK_3), provider(None)],
        [provider("a")],
    ):
        warehouse.bronze(PROVIDERS).append(bronze_rows(spark, PROVIDERS, rows))
        await_all(start_silver_upsert(warehouse, PROVIDERS, track_sightings=True))
    columns = ["provider_id", "num_certified_beds", "first_seen", "last_seen"]
    assert_rows_equal(
        with_seen_dates(warehouse, PROVIDERS).select(*columns),
        [("a", 30, WEEK_1, WEEK_3), (None, 20, WEEK_1, WEEK_1)],
    )


def test_state_totals_match_batch_result_after_each_write(spark, warehouse, odd_export):
    export = ExportTables(spark, odd_export)
    raw_dimensions = [export.bronze(dataset) for dataset in (PROVIDERS, CLAIMS)]
    dimensions = [materialize(export.clean(dataset)) for dataset in (PROVIDERS, CLAIMS)]
    bronze_table = warehouse.bronze(STAFFING)
    writers_by_predicate = {
        "hash(*) < 0": bronze_table.append,
        "hash(*) > -1e9": bronze_table.append,
    }
    for predicate, write in (
        writers_by_predicate | {"hash(*) > 1e9": bronze_table.overwrite_partitions}
    ).items():
        write(export.bronze(STAFFING).filter(predicate))
        with stopped_at(gold.AggregationSpec, "of", call=2):
            await_all(start_state_totals(warehouse, *dimensions))
        await_all(start_state_totals(warehouse, *dimensions))
        expected_df = gold.BY_STATE_AND_DATE.of(
            gold.build_provider_days_from_bronze(bronze_table.read(), *raw_dimensions)
        )
        assert_rows_equal(state_totals_table(warehouse).read(), expected_df)
