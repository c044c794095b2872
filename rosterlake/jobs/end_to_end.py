"""The scheduled end-to-end pipeline, from the shared drive to the gold tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from rosterlake.jobs.bronze import run_bronze
from rosterlake.jobs.common import JobReport, Mode
from rosterlake.jobs.gold import run_gold
from rosterlake.jobs.ingest import run_ingest
from rosterlake.jobs.setup import create_tables
from rosterlake.jobs.silver import run_silver
from rosterlake.warehouse import Warehouse


def run_end_to_end(
    warehouse: Warehouse,
    files: DataFrame,
    changes: DataFrame | None,
    mode: Mode | str,
    start_date: date | None = None,
    *,
    persist_state: bool = True,
    ingest_time: datetime | None = None,
    load_time: datetime | None = None,
) -> list[JobReport]:
    """Run setup, ingest, bronze, silver and gold in order, stopping at the first failure.

    Each stage reads only the previous stage's persisted output and is safe to rerun. After a
    failure, retry with the same arguments. Silver keeps one row per key in either mode.
    """
    mode = Mode(mode)
    start_date = mode.first_date(start_date)
    create_tables(warehouse)
    run_ingest(
        warehouse,
        files,
        changes,
        full_refresh=mode is Mode.FULL,
        persist_state=persist_state,
        run_time=ingest_time,
    )
    reports = [
        run_bronze(warehouse, mode, start_date, run_time=load_time),
        run_silver(warehouse, mode, start_date, reconcile=True, run_time=load_time),
    ]
    run_gold(warehouse)
    return reports
