"""End-to-end stream from the drive's change feed through the landing zone and bronze to silver."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rosterlake.datasets import DATASETS, Dataset
from rosterlake.jobs.bronze import load_landed_files
from rosterlake.jobs.common import MIN_INGEST_DATE
from rosterlake.jobs.silver import reconcile_drops
from rosterlake.session import concurrently
from rosterlake.sources.landing import filter_drops
from rosterlake.storage import materialize
from rosterlake.streaming.ingest import read_change_stream, land_changed_files
from rosterlake.streaming.runner import FILES_PER_BATCH, start_foreach_batch
from rosterlake.warehouse import Warehouse


def start_end_to_end(
    warehouse: Warehouse,
    feed_dir: str,
    list_files: Callable[[], DataFrame],
    *,
    interval: str | None = None,
    pages_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Land changed files, load them into bronze and reconcile silver in each micro-batch.

    Files are landed as in ``start_change_feed_ingest``. Rows use the change event's timestamp as
    ``loaded_at``, so results do not depend on arrival order. Landing a file again replaces all
    rows previously loaded from it.
    """

    def load_and_reconcile(latest_events: DataFrame, dataset: Dataset) -> None:
        # Safe to collect: a dataset has only one path per day.
        drops = filter_drops(latest_events, dataset, MIN_INGEST_DATE).collect()
        if drops:
            load_landed_files(
                warehouse, dataset, {drop.path: drop.change_time for drop in drops}
            )
            reconcile_drops(warehouse, dataset, {drop.ingest_date for drop in drops})

    def process_batch(events: DataFrame, _batch_id: int) -> None:
        latest_events = materialize(land_changed_files(warehouse, events, list_files()))
        concurrently(
            warehouse.spark,
            (
                partial(load_and_reconcile, latest_events, dataset)
                for dataset in DATASETS
            ),
        )

    events = read_change_stream(warehouse, feed_dir, pages_per_batch)
    return start_foreach_batch(warehouse, "end_to_end", events, process_batch, interval)
