"""Ingest CSV files into the landing zone as change events arrive from the drive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from rosterlake import storage
from rosterlake.functions.dates import date_in_predicate
from rosterlake.jobs.ingest import ingest_state_dir, land
from rosterlake.operators.timeseries import collect_distinct_dates
from rosterlake.operators.versions import latest_per_key
from rosterlake.sources import drive
from rosterlake.streaming.runner import (
    FILES_PER_BATCH,
    read_file_stream,
    start_foreach_batch,
)
from rosterlake.warehouse import Warehouse

LOG_SCHEMA = "path string, ingest_date date, file_id string, change_time timestamp_ntz, sha256 string"
PRECEDENCE = ("change_time", "file_id")


def start_change_feed_ingest(
    warehouse: Warehouse,
    feed_dir: str,
    list_files: Callable[[], DataFrame],
    *,
    interval: str | None = None,
    pages_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Land each changed CSV file under the date of its change event.

    ``list_files`` returns the drive's current listing and is called once per micro-batch. If events
    share a path, the latest is used regardless of arrival order; the highest file ID breaks ties.
    """
    return start_foreach_batch(
        warehouse,
        "change_feed_ingest",
        read_change_stream(warehouse, feed_dir, pages_per_batch),
        lambda batch_df, _batch_id: land_changed_files(
            warehouse, batch_df, list_files()
        ),
        interval,
    )


def read_change_stream(
    warehouse: Warehouse, feed_dir: str, pages_per_batch: int
) -> DataFrame:
    """Return a stream of change events for CSV files in the watched folder."""
    spark = warehouse.spark
    schema = drive.CHANGE_SCHEMA
    changes = read_file_stream(
        spark, feed_dir, "json", schema, pages_per_batch, **drive.FEED_OPTIONS
    )
    return drive.filter_relevant_changes(changes, warehouse.config.watched_folder)


def land_changed_files(
    warehouse: Warehouse, events: DataFrame, files: DataFrame
) -> DataFrame:
    """Land the files whose events supersede the version at their path, then log them.

    Returns the input events that are now the latest for their ``path``. Repeating the call returns
    the same result.
    """
    path = drive.landing_path(
        drive.dataset_from_file_name(col("name")), col("ingest_date")
    )
    incoming_events = storage.materialize(
        events.groupBy("file_id", col("change_time").cast("date").alias("ingest_date"))
        .agg(F.max("change_time").alias("change_time"))
        .join(files.select("file_id", "name"), "file_id")
        .withColumn("path", path)
        .drop("name")
    )
    [dates] = collect_distinct_dates(incoming_events, "ingest_date")
    landed_events = _read_log(warehouse).filter(date_in_predicate("ingest_date", dates))
    candidates = incoming_events.withColumn("landed", lit(False)).unionByName(
        landed_events.drop("sha256").withColumn("landed", lit(True))
    )
    latest_events = latest_per_key(candidates, ["path"], PRECEDENCE)
    pending_events = latest_events.filter("NOT landed").drop("landed")
    land(warehouse, pending_events, files).write.parquet(
        _log_dir(warehouse), mode="append"
    )
    return incoming_events.join(latest_events, ["path", *PRECEDENCE], "semi")


def read_landed_files(warehouse: Warehouse) -> DataFrame:
    """Return the latest change event and content checksum for each path the stream has landed."""
    return latest_per_key(_read_log(warehouse), ["path"], PRECEDENCE)


def _read_log(warehouse: Warehouse) -> DataFrame:
    storage.make_folder(warehouse.spark, _log_dir(warehouse))
    return warehouse.spark.read.schema(LOG_SCHEMA).parquet(
        storage.escape_glob(_log_dir(warehouse))
    )


def _log_dir(warehouse: Warehouse) -> str:
    return f"{ingest_state_dir(warehouse)}/landed_notices"
