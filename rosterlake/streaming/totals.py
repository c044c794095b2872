"""Incrementally update daily staffing totals by state as corrections arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rosterlake.datasets import STAFFING, VERSION_COLUMNS
from rosterlake.functions.dates import date_in_predicate
from rosterlake.operators.reshape import create_local_dataframe
from rosterlake.operators.timeseries import collect_distinct_dates
from rosterlake.operators.versions import latest_per_key
from rosterlake.plans import gold
from rosterlake.plans.silver import filter_staffing_by_dates, typed_staffing_in_period
from rosterlake.sources.dates import dim_dates
from rosterlake.storage import materialize
from rosterlake.streaming.history import BronzeStreamConsumer
from rosterlake.streaming.runner import FILES_PER_BATCH
from rosterlake.warehouse import Table, Warehouse


def state_totals_table(warehouse: Warehouse) -> Table:
    """Return the totals table, which has one row per state and date."""
    return warehouse.gold_db.table("agg_state_daily_metrics")


def start_state_totals(
    warehouse: Warehouse,
    providers: DataFrame,
    claims: DataFrame,
    *,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Stream bronze staffing rows and update the totals for every work date in each micro-batch.

    ``providers`` and ``claims`` are cleaned, static dimensions. The stream stores the latest
    version of each provider day in its own table and recomputes affected dates from it. Subtracting
    superseded rows instead would accumulate rounding errors and double-count replayed batches.
    """
    period = warehouse.config.period
    calendar = dim_dates(warehouse.spark, period)
    latest_table = warehouse.gold_db.table("state_daily_winners", "work_date")
    totals_table = state_totals_table(warehouse)

    def parse_staffing(bronze_df: DataFrame) -> DataFrame:
        return typed_staffing_in_period(bronze_df, period, gold.STAFFING_COLUMNS)

    def compute_totals(staffing: DataFrame) -> DataFrame:
        provider_days = gold.daily_provider_metrics(
            staffing, providers, claims, calendar
        )
        return gold.BY_STATE_AND_DATE.of(provider_days)

    def recompute_dates(dates: set[date], versions: DataFrame) -> None:
        latest_df = materialize(
            latest_table.clustered(
                latest_per_key(versions, STAFFING.key, VERSION_COLUMNS)
            )
        )
        unaffected_totals = totals_table.read().filter(
            f"NOT {date_in_predicate('date', dates)}"
        )
        with latest_table.change() as change:
            change.replace_partitions(latest_table, latest_df, dates)
            change.replace(
                totals_table, unaffected_totals.unionByName(compute_totals(latest_df))
            )

    def process_batch(batch_df: DataFrame) -> None:
        versions = materialize(parse_staffing(batch_df))
        [dates] = collect_distinct_dates(versions, "work_date")
        if dates:
            recompute_dates(dates, latest_table.read(dates).unionByName(versions))

    def reconcile(ingest_dates: set[date]) -> None:
        [dates] = collect_distinct_dates(
            latest_table.read().filter(date_in_predicate("ingest_date", ingest_dates)),
            "work_date",
        )
        if dates:
            recompute_dates(
                dates,
                parse_staffing(
                    filter_staffing_by_dates(warehouse.bronze(STAFFING).read(), dates)
                ),
            )

    warehouse.gold_db.create()
    latest_table.declare_like(
        parse_staffing(
            create_local_dataframe(warehouse.spark, [], STAFFING.bronze_schema)
        )
    )
    totals_table.declare_like(compute_totals(latest_table.read()))
    latest_table.recover()
    consumer = BronzeStreamConsumer(
        warehouse, STAFFING, "state_totals", process_batch, reconcile
    )
    return consumer.start(interval, files_per_batch)
