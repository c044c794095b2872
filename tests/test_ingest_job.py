"""Tests for ingesting drive files into the landing zone and checkpointing between runs."""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from rosterlake import storage
from rosterlake.crosscheck import build_reference_sql
from rosterlake.inputs import ExportTables
from rosterlake.jobs import ingest
from rosterlake.operators.reshape import create_local_dataframe
from rosterlake.sources import drive
from rosterlake.sources.files import write_files
from rosterlake.warehouse import Warehouse
from tests.builders import (
    make_drive_file,
    make_change_feed_df,
    read_landed_texts,
    make_listing_df,
    make_change_event,
    stopped_at,
)
from tests.comparison import assert_matches_sql, assert_rows_equal

CHECKPOINT = datetime(2024, 8, 5, 6)
RUN_TIME = datetime(2024, 8, 12, 6)
TICK = timedelta(microseconds=1)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


def landed(**contents: str) -> dict[str, str]:
    return {
        f"raw/{name}.csv/ingest_date=2024-08-12/{name}.csv": text
        for name, text in contents.items()
    }


def test_full_refresh_ingests_latest_file_per_dataset(spark, warehouse, any_size):
    listing_df = make_listing_df(
        spark,
        make_drive_file("3", "clash.csv", "older"),
        make_drive_file("1", "clash.txt", "lesser id", day=2),
        make_drive_file("2", "folder/clash.csv", "é\r\n", day=2),
        make_drive_file(
            "4", "trashed.csv", trashed=True, parents=["elsewhere", "fld_intake"]
        ),
        make_drive_file("5", "blank", None),
        make_drive_file("6", "typed.csv", mime_type="TEXT/CSV"),
        make_drive_file("7", "unfiled.csv", parents=None),
    )
    ingest.save_checkpoint(warehouse, CHECKPOINT)
    for _ in range(2):
        manifest_df = ingest.run_ingest(
            warehouse, listing_df, full_refresh=True, run_time=RUN_TIME
        )
        assert read_landed_texts(warehouse) == landed(
            clash="é\r\n", trashed="x", blank=""
        )
    collision_df = manifest_df.filter("dataset = 'clash'").select(
        "file_id", "candidates", "sha256"
    )
    assert_rows_equal(
        collision_df, [("2", 3, hashlib.sha256("é\r\n".encode()).hexdigest())]
    )
    assert ingest.load_checkpoint(warehouse) == CHECKPOINT


def test_dataset_from_file_name_strips_last_extension(spark):
    dataset_by_name = {
        "A b.c.CSV": "A b.c",
        ".csv": ".csv",
        "x.": "x.",
        "d.e/f": "f",
        "..csv": ".",
    }
    df = create_local_dataframe(spark, zip(dataset_by_name), "name string")
    assert_rows_equal(
        df.select("name", drive.dataset_from_file_name(df.name)),
        dataset_by_name.items(),
    )


def test_incremental_run_processes_change_events_since_checkpoint(spark, warehouse):
    names = ["early", "first", "last", "late", "removed"]
    files = {name: make_drive_file(name, f"{name}.csv") for name in names}
    changes_df = make_change_feed_df(
        spark,
        make_change_event(files["early"], CHECKPOINT),
        make_change_event(files["first"] | {"name": "old name.csv"}, CHECKPOINT + TICK),
        make_change_event(files["first"], RUN_TIME, removed=True, file=None),
        *[make_change_event(files["last"], RUN_TIME)] * 2,
        make_change_event(files["late"], RUN_TIME + TICK),
        make_change_event(files["removed"], RUN_TIME, removed=True),
        make_change_event(make_drive_file("deleted", "deleted.csv"), RUN_TIME),
    )
    ingest.save_checkpoint(warehouse, CHECKPOINT)

    def run_incremental():
        listing_df = make_listing_df(spark, *files.values())
        return ingest.run_ingest(
            warehouse, listing_df, changes_df, persist_state=True, run_time=RUN_TIME
        )

    for failure_point in (
        (ingest, "land"),
        (ingest, "save_checkpoint"),
        (storage, "rename_over"),
    ):
        with stopped_at(*failure_point):
            run_incremental()
        assert ingest.load_checkpoint(warehouse) == CHECKPOINT
    assert_rows_equal(
        run_incremental().select("file_id", "candidates"), [("first", 1), ("last", 1)]
    )
    assert ingest.load_checkpoint(warehouse) == RUN_TIME
    assert run_incremental().isEmpty()
    assert read_landed_texts(warehouse) == landed(first="x", last="x")


@pytest.mark.parametrize("damage", [b"", b"\xff\xfe"])
def test_corrupt_checkpoint_raises_unless_full_refresh(spark, warehouse, damage):
    file = make_drive_file("1", "a.csv")
    drive_inputs = make_listing_df(spark, file), make_change_feed_df(
        spark, make_change_event(file, CHECKPOINT)
    )
    ingest.save_checkpoint(warehouse, CHECKPOINT)
    Path(ingest.checkpoint_path(warehouse)).write_bytes(damage)
    with pytest.raises(ingest.CorruptCheckpointError):
        ingest.run_ingest(
            warehouse, *drive_inputs, persist_state=True, run_time=RUN_TIME
        )
    assert read_landed_texts(warehouse) == {}
    ingest.run_ingest(
        warehouse,
        *drive_inputs,
        full_refresh=True,
        persist_state=True,
        run_time=RUN_TIME,
    )
    assert ingest.load_checkpoint(warehouse) == RUN_TIME


def test_invalid_file_name_is_logged_and_skipped(spark, warehouse, caplog):
    listing_df = make_listing_df(
        spark, make_drive_file("long", "n" * 300), make_drive_file("fine", "fine.csv")
    )
    manifest_df = ingest.run_ingest(
        warehouse, listing_df, full_refresh=True, run_time=RUN_TIME
    )
    assert read_landed_texts(warehouse) == landed(fine="x")
    assert_rows_equal(
        manifest_df.filter("sha256 IS NULL").select("file_id"), [("long",)]
    )
    assert "1 files have impossible names" in caplog.text


def test_incremental_run_requires_change_feed(spark, warehouse):
    with pytest.raises(ValueError, match="change feed"):
        ingest.run_ingest(warehouse, make_listing_df(spark))


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = create_local_dataframe(
        spark, [("raw/../../escaped", "x")], "path string, content string"
    )
    with pytest.raises(Exception, match="does not lie beneath"):
        write_files(files_df, str(tmp_path / "zone")).collect()
    assert not list(tmp_path.iterdir())


def test_change_events_round_trip_through_json_feed(spark, tmp_path, mixed_export):
    changes_df = ExportTables(spark, mixed_export).table("drive_changes")
    changes_df.write.options(**drive.FEED_OPTIONS).json(str(tmp_path), mode="append")
    actual_df = drive.filter_relevant_changes(
        drive.read_change_feed(spark, str(tmp_path)), "fld_intake"
    )
    assert_matches_sql(actual_df, build_reference_sql("relevant_notices"), mixed_export)
