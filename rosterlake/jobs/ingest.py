"""Ingest CSV files from the shared drive into date-based paths in the landing zone."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rosterlake import storage
from rosterlake.functions.dates import as_utc, timestamp_literal, utc_now
from rosterlake.jobs.common import logger
from rosterlake.operators.joins import broadcast_if_small
from rosterlake.operators.versions import latest_per_key
from rosterlake.sources import drive
from rosterlake.sources.files import write_files
from rosterlake.warehouse import Warehouse

MANIFEST_SCHEMA = (
    "path string, dataset string, file_id string, candidates bigint, sha256 string, "
    "ingest_date date, run_time timestamp_ntz, run_id bigint"
)


class CorruptCheckpointError(ValueError):
    """The checkpoint has no valid timestamp. A full refresh with ``persist_state`` replaces it."""


def run_ingest(
    warehouse: Warehouse,
    files: DataFrame,
    changes: DataFrame | None = None,
    *,
    full_refresh: bool = False,
    persist_state: bool = False,
    run_time: datetime | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Ingest the watched folder's CSV files and return the run's manifest, one row per path.

    A full refresh ingests every matching file listed in ``files``. An incremental run ingests those
    with an event in ``changes`` after the checkpoint and up to ``run_time``. If several files map
    to the same path, the most recently modified one is used. With ``persist_state`` the checkpoint
    advances, but only after all files are written, so an interrupted run loses no data. A file
    whose name is invalid in the landing zone is logged and has a null ``sha256``; the other files
    are still written.
    """
    run_time = run_time or utc_now()
    if full_refresh:
        files = candidates_df = drive.filter_csv_files(
            files, warehouse.config.watched_folder
        )
    elif changes is None:
        raise ValueError("an incremental ingest needs the change feed")
    else:
        candidates_df = files.join(
            _get_changed_file_ids(warehouse, changes, run_time), "file_id", "semi"
        )

    run_timestamp = timestamp_literal(run_time)
    copy_plan_df = drive.latest_file_per_dataset(candidates_df).withColumns(
        {
            "path": drive.landing_path(col("dataset"), run_timestamp.cast("date")),
            "ingest_date": run_timestamp.cast("date"),
            "run_time": run_timestamp,
            "run_id": lit(run_id).cast("bigint"),
        }
    )
    manifest_path = f"{_manifests_dir(warehouse)}/{uuid.uuid4().hex}"
    land(warehouse, copy_plan_df, files).write.parquet(manifest_path)
    if persist_state:
        save_checkpoint(warehouse, run_time)
    manifest_df = _read_manifests(warehouse, manifest_path)
    if rejected_count := manifest_df.filter("sha256 IS NULL").count():
        logger.warning(
            "ingest: %d files have impossible names; see %s",
            rejected_count,
            manifest_path,
        )
    return manifest_df


def replay_runs(
    warehouse: Warehouse, runs: DataFrame, files: DataFrame, changes: DataFrame
) -> None:
    """Replay scheduled ingest runs chronologically, each from the last saved checkpoint.

    ``runs`` has the columns ``run_id``, ``run_time``, ``full_refresh`` and ``persist_state``. A
    full refresh only includes files modified at or before its run time.
    """
    for run in runs.orderBy("run_time", "run_id").toLocalIterator():
        as_of_filter = col("modified_time") <= timestamp_literal(run.run_time)
        run_ingest(
            warehouse,
            files.filter(as_of_filter) if run.full_refresh else files,
            changes,
            full_refresh=bool(run.full_refresh),
            persist_state=bool(run.persist_state),
            run_time=run.run_time,
            run_id=run.run_id,
        )


def land(warehouse: Warehouse, copy_plan_df: DataFrame, files: DataFrame) -> DataFrame:
    """Copy each planned ``file_id`` to its ``path`` when an action runs, and add its ``sha256``.

    Files are selected using metadata only, so contents go straight from the scan to the landing zone.
    """
    copy_plan_df = broadcast_if_small(storage.materialize(copy_plan_df))
    contents_df = files.select("file_id", "content").join(copy_plan_df, "file_id")
    return write_files(contents_df, warehouse.config.landing_dir)


def read_all_manifests(warehouse: Warehouse) -> DataFrame:
    """Read the manifest rows of all ingest runs."""
    storage.make_folder(warehouse.spark, _manifests_dir(warehouse))
    return _read_manifests(warehouse, _manifests_dir(warehouse))


def get_latest_manifest_entries(warehouse: Warehouse) -> DataFrame:
    """Return the latest manifest row for each landing path."""
    return latest_per_key(
        read_all_manifests(warehouse), ["path"], ["run_time", "run_id"]
    )


def ingest_state_dir(warehouse: Warehouse) -> str:
    """Return the directory for the checkpoint and the Parquet records of each ingested ``path``."""
    return f"{warehouse.config.state_dir}/ingest"


def load_checkpoint(warehouse: Warehouse) -> datetime | None:
    """Return the change feed's high-water mark, or None if no checkpoint has been saved.

    Raises if the checkpoint is corrupt. Restarting from scratch would ingest old files under
    today's date, where they would supersede their own later corrections.
    """
    try:
        text = storage.read_state(warehouse.spark, checkpoint_path(warehouse))
        return None if text is None else datetime.fromisoformat(text)
    except ValueError as error:
        raise CorruptCheckpointError(
            f"{checkpoint_path(warehouse)} is unreadable"
        ) from error


def save_checkpoint(warehouse: Warehouse, high_water_mark: datetime) -> None:
    """Save the timestamp up to which the change feed has been ingested."""
    text = as_utc(high_water_mark).isoformat()
    storage.write_state(warehouse.spark, checkpoint_path(warehouse), text)


def _get_changed_file_ids(
    warehouse: Warehouse, changes: DataFrame, run_time: datetime
) -> DataFrame:
    events_df = changes.filter(col("change_time") <= timestamp_literal(run_time))
    if checkpoint := load_checkpoint(warehouse):
        events_df = events_df.filter(col("change_time") > timestamp_literal(checkpoint))
    relevant_events_df = drive.filter_relevant_changes(
        events_df, warehouse.config.watched_folder
    )
    return relevant_events_df.select("file_id").distinct()


def _read_manifests(warehouse: Warehouse, directory: str) -> DataFrame:
    reader = warehouse.spark.read.schema(MANIFEST_SCHEMA).option(
        "recursiveFileLookup", "true"
    )
    return reader.parquet(storage.escape_glob(directory))


def _manifests_dir(warehouse: Warehouse) -> str:
    return f"{ingest_state_dir(warehouse)}/manifests"


def checkpoint_path(warehouse: Warehouse) -> str:
    return f"{ingest_state_dir(warehouse)}/checkpoint.txt"
