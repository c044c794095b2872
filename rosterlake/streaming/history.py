"""Stream from a bronze table, handling appended files and occasional partition overwrites."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rosterlake.datasets import Dataset
from rosterlake.session import limit_shuffle_tasks
from rosterlake.storage import estimate_size_bytes, exists, read_state, write_state
from rosterlake.streaming.runner import (
    await_all,
    read_file_stream,
    list_batch_files,
    start_foreach_batch,
    stream_state_dir,
)
from rosterlake.warehouse import Table, Warehouse


@dataclass(frozen=True)
class BronzeStreamConsumer:
    """Passes new bronze rows to ``take`` and the dates of overwritten partitions to ``settle``.

    Overwriting a partition can delete rows, which a stream of new files cannot detect.
    """

    warehouse: Warehouse
    dataset: Dataset
    name: str
    take: Callable[[DataFrame], None]
    settle: Callable[[set[date]], None]

    def start(self, interval: str | None, files_per_batch: int) -> StreamingQuery:
        """Start the stream. A missing file fails the query until its partition is reloaded."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            files = list_batch_files(self.warehouse, self.name, batch_id)
            # A micro-batch has its own session, and its query plan does not list its input files.
            limit_shuffle_tasks(
                batch_df.sparkSession, estimate_size_bytes(spark, files)
            )
            self.take(batch_df)
            self._refuse_losses(files)
            self._settle_replacements()

        spark = self.warehouse.spark
        folder = self._table.location
        schema = self.dataset.bronze_schema
        options = {"ignoreMissingFiles": "true"}
        stream = read_file_stream(
            spark, folder, "parquet", schema, files_per_batch, **options
        )
        # An emptied partition produces no new files, so it does not trigger a micro-batch.
        if self._unsettled()[1]:
            await_all(
                start_foreach_batch(
                    self.warehouse, self.name, stream, process_batch, None
                )
            )
            self._settle_replacements()
        return start_foreach_batch(
            self.warehouse, self.name, stream, process_batch, interval
        )

    def _refuse_losses(self, files: list[str]) -> None:
        """Raise if a file is missing and was not replaced, since Spark silently skips it."""
        for file in files:
            partition, name = file.split("/")[-2:]
            if exists(self.warehouse.spark, file) or self._table.has_set_aside(
                partition, name
            ):
                continue
            if partition not in (f"ingest_date={day}" for day in self._unsettled()[1]):
                raise FileNotFoundError(
                    f"{file} does not exist any more; reload its partition"
                )

    def _settle_replacements(self) -> None:
        latest_replacement, dates = self._unsettled()
        if dates:
            self._table.repair()
            self.settle(dates)
            write_state(self.warehouse.spark, self._marker, latest_replacement)

    def _unsettled(self) -> tuple[str, set[date]]:
        return self._table.replaced_since(
            read_state(self.warehouse.spark, self._marker) or ""
        )

    @property
    def _table(self) -> Table:
        return self.warehouse.bronze(self.dataset)

    @property
    def _marker(self) -> str:
        return stream_state_dir(self.warehouse, f"{self.name}_settled.txt")
