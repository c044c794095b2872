"""Load each version of a landed CSV file into bronze exactly once."""

from __future__ import annotations

import itertools
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import regexp_extract
from pyspark.sql.streaming import StreamingQuery

from rosterlake import storage
from rosterlake.datasets import Dataset
from rosterlake.functions.dates import utc_now
from rosterlake.jobs.bronze import load_landed_files
from rosterlake.jobs.common import MIN_INGEST_DATE
from rosterlake.jobs.ingest import ingest_state_dir
from rosterlake.sources.landing import (
    DROP_PATH_PATTERN,
    dataset_folder,
    filter_drops,
    list_drops,
)
from rosterlake.streaming.runner import (
    FILES_PER_BATCH,
    await_all,
    read_file_stream,
    start_foreach_batch,
    stream_state_dir,
)
from rosterlake.warehouse import Warehouse

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_bronze_load(
    warehouse: Warehouse,
    dataset: Dataset,
    *,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Load a dataset's new CSV files into bronze and replace the records of modified files.

    Spark's file source reports each path only once, so this stream also reads the ingest logs of
    landed files. To detect files overwritten by other writers, each start processes the backlog
    and then compares the landing zone with the file versions already loaded.
    """
    spark = warehouse.spark
    landing_dir = warehouse.config.landing_dir
    stream_name = f"{dataset.bronze_table}_load"
    load_log_dir = stream_state_dir(warehouse, f"{stream_name}_versions")

    def select_drop_paths(files: DataFrame) -> DataFrame:
        return filter_drops(files, dataset, MIN_INGEST_DATE).select("path")

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        load_files(batch_df.collect())

    def load_files(files: Iterable[Row]) -> None:
        paths = (file.path for file in files)
        while chunk := list(itertools.islice(paths, files_per_batch)):
            loaded_files = load_landed_files(
                warehouse, dataset, dict.fromkeys(chunk, utc_now())
            )
            loaded_files.coalesce(1).write.parquet(load_log_dir, mode="append")

    def read_stream(
        folder: str, file_format: str, schema: str, **options: str
    ) -> DataFrame:
        options["recursiveFileLookup"] = "true"
        return read_file_stream(
            spark, folder, file_format, schema, files_per_batch, **options
        )

    new_files = read_stream(
        dataset_folder(landing_dir, dataset), "binaryFile", _LISTING_SCHEMA
    )
    ingest_log_dir = ingest_state_dir(warehouse)
    landed_files = read_stream(
        ingest_log_dir, "parquet", "path string", pathGlobFilter="*.parquet"
    )
    paths = landed_files.union(
        new_files.select(regexp_extract("path", f"/({DROP_PATH_PATTERN})", 1))
    )
    await_all(
        start_foreach_batch(
            warehouse, stream_name, select_drop_paths(paths), load_batch, None
        )
    )

    storage.make_folder(spark, load_log_dir)
    load_log = spark.read.schema("path string, version string").parquet(
        storage.escape_glob(load_log_dir)
    )
    changed_files = list_drops(spark, landing_dir, dataset).join(
        load_log, ["path", "version"], "anti"
    )
    load_files(select_drop_paths(changed_files).toLocalIterator())
    return start_foreach_batch(
        warehouse, stream_name, select_drop_paths(paths), load_batch, interval
    )
