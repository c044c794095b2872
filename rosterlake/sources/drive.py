"""Read the shared drive's file listing and change feed, and map files to landing paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    format_string,
    regexp_replace,
    substring_index,
)

from rosterlake.operators.versions import latest_per_key
from rosterlake.storage import escape_glob

CSV_MIME_TYPE = "text/csv"
DEFAULT_WATCHED_FOLDER = "fld_intake"

FILE_SCHEMA = (
    "file_id string, name string, mime_type string, parents array<string>, "
    "modified_time timestamp_ntz, trashed boolean, md5_checksum string, size_bytes bigint, "
    "content string"
)
CHANGE_SCHEMA = (
    "file_id string, change_type string, change_time timestamp_ntz, removed boolean, "
    "file struct<id: string, name: string, mime_type: string, parents: array<string>>"
)
# Spark's default JSON format would truncate change times to milliseconds. A malformed event fails
# the read, because skipping it would silently lose a file.
FEED_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "mode": "FAILFAST",
}


def read_file_listing(spark: SparkSession, location: str) -> DataFrame:
    """Read the drive's file and folder listing, including contents, from Parquet."""
    return spark.read.schema(FILE_SCHEMA).parquet(escape_glob(location))


def read_change_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Read all events from a change feed stored as JSON Lines pages."""
    return (
        spark.read.schema(CHANGE_SCHEMA)
        .options(**FEED_OPTIONS)
        .json(escape_glob(feed_dir))
    )


def filter_relevant_changes(changes: DataFrame, folder_id: str) -> DataFrame:
    """Return non-removal events for CSV files in the folder, including duplicates."""
    return changes.filter(
        ~col("removed")
        & (col("change_type") == "file")
        & _is_csv_in_folder(folder_id, "file.mime_type", "file.parents")
    ).select(
        col("file.id").alias("file_id"),
        col("file.name").alias("file_name"),
        "change_time",
    )


def filter_csv_files(files: DataFrame, folder_id: str) -> DataFrame:
    """Return the CSV files directly in the folder, including trashed files."""
    return files.filter(_is_csv_in_folder(folder_id, "mime_type", "parents"))


def dataset_from_file_name(file_name: Column) -> Column:
    """Derive the dataset name by stripping a file's directory and last extension."""
    return regexp_replace(
        substring_index(file_name, "/", -1), r"(?s)(?<=.)\.[^.]+\z", ""
    )


def latest_file_per_dataset(files: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the ``file_id`` to land and the number of ``candidates`` for each ``dataset``.

    Select the last modified file, with its ``extra_columns``, breaking ties by the greatest id.
    """
    dataset = dataset_from_file_name(col("name")).alias("dataset")
    return latest_per_key(
        files.select(dataset, "modified_time", "file_id", *extra_columns),
        ["dataset"],
        ["modified_time", "file_id"],
        columns=["dataset", "file_id", *extra_columns],
        totals={"candidates": "count(*)"},
    )


def landing_path(dataset: Column, ingest_date: Column) -> Column:
    """Build the file path for a dataset and ingest date, relative to the landing zone."""
    pattern = "raw/%1$s.csv/ingest_date=%2$s/%1$s.csv"
    return format_string(pattern, dataset, ingest_date.cast("string"))


def _is_csv_in_folder(folder_id: str, mime_type_col: str, parents_col: str) -> Column:
    return (col(mime_type_col) == CSV_MIME_TYPE) & array_contains(
        parents_col, folder_id
    )
