"""Helpers for reading file streams and running checkpointed micro-batch queries."""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rosterlake import storage
from rosterlake.warehouse import Warehouse

# Maximum number of files per micro-batch; the rest are deferred to later batches.
FILES_PER_BATCH = 10_000
# By default Spark ignores files a week older than the newest one. Effectively disable that limit.
_MAX_FILE_AGE = "100000d"


def read_file_stream(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: str,
    files_per_batch: int,
    **options: str,
) -> DataFrame:
    """Stream the files that arrive in a folder, regardless of their modification times."""
    storage.make_folder(spark, folder)
    return spark.readStream.load(
        storage.escape_glob(folder),
        file_format,
        schema,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
        **options,
    )


def start_foreach_batch(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each batch and its ID, resuming from the checkpoint ``name``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", stream_state_dir(warehouse, name))
        .trigger(**trigger)
        .start()
    )


def stream_state_dir(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.config.state_dir}/streams/{name}"


def list_batch_files(warehouse: Warehouse, name: str, batch_id: int) -> list[str]:
    """List a micro-batch's input files from the checkpoint of a single-source file stream."""
    log_dir = f"{storage.escape_glob(stream_state_dir(warehouse, name))}/sources/0"
    reader = warehouse.spark.read.schema("path string, batchId long")
    entries = reader.json(f"{log_dir}/{{{batch_id},{batch_id}.compact}}").filter(
        f"batchId = {batch_id}"
    )
    return [unquote(entry.path) for entry in entries.collect()]


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
