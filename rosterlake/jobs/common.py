"""Load modes and reporting shared by the load jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date
from enum import StrEnum

from rosterlake.warehouse import Database
from rosterlake.warehouse.inventory import row_counts

logger = logging.getLogger("rosterlake.jobs")

# Lower bound on the ingest date for a full load.
MIN_INGEST_DATE = date(1900, 1, 1)


class Mode(StrEnum):
    """Whether a job loads all history or only data ingested on or after a start date."""

    FULL = "full"
    INCREMENTAL = "incremental"

    def first_date(self, start_date: date | None) -> date:
        """Return the earliest ingest date to read. A full load ignores ``start_date``."""
        if self is Mode.FULL:
            return MIN_INGEST_DATE
        if start_date is None:
            raise ValueError("an incremental load needs a start date")
        return start_date


@dataclass(frozen=True)
class JobReport:
    """Load metrics by table name: records read, post-load row counts and partitions written."""

    job_name: str
    records_read: dict[str, int] = field(default_factory=dict)
    table_rows: dict[str, int] = field(default_factory=dict)
    partitions_written: dict[str, list[date]] = field(default_factory=dict)

    def log(self) -> None:
        for table, record_count in sorted(self.records_read.items()):
            logger.info(
                "%s: read %d records for %s", self.job_name, record_count, table
            )
        for table, row_count in sorted(self.table_rows.items()):
            logger.info("%s: %s holds %d rows", self.job_name, table, row_count)


def count_table_rows(*databases: Database) -> dict[str, int]:
    """Return row counts by table name. The counts come from Parquet file footers."""
    counts_df = row_counts({database.name: database for database in databases})
    return {row.table_name: row.row_count for row in counts_df.collect()}
