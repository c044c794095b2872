"""Gold layer: build reporting tables from silver, apply late-arriving rows, or publish views."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from rosterlake import storage
from rosterlake.datasets import STAFFING
from rosterlake.functions.dates import date_in_predicate
from rosterlake.jobs.common import logger
from rosterlake.jobs.silver import merge_into_silver
from rosterlake.operators.joins import broadcast_if_small, join_null_safe
from rosterlake.operators.reshape import union_labelled
from rosterlake.operators.timeseries import collect_distinct_dates
from rosterlake.plans import gold
from rosterlake.plans.silver import clean
from rosterlake.session import concurrently
from rosterlake.sources.dates import date_spine
from rosterlake.warehouse import Table, Warehouse
from rosterlake.warehouse.merge import replace_keys

SUMMARY_BUILDERS = {
    "agg_daily_metrics": gold.agg_daily_metrics,
    "agg_provider_metrics": gold.agg_provider_metrics,
    "agg_state_metrics": gold.agg_state_metrics,
}
PROVIDER_DAY_KEY = ["date", "provider_id"]
# Up to this row count, repartition provider days by date to avoid writing small files.
MAX_CLUSTERED_DAYS = 1_000_000

# Maps a table name to a validation function that is applied to its new rows and may fail the build.
Guards = Mapping[str, Callable[[DataFrame], DataFrame]]


class RebuildResult(NamedTuple):
    """Outcome of an audited rebuild: 'published', 'rejected' or 'failed' (no duplicate count)."""

    outcome: str
    repeated_keys: int | None


class _BuildRejectedError(Exception):
    """Raised to abort a staged build without publishing it."""


def run_gold(warehouse: Warehouse) -> None:
    """Rebuild the four gold tables from silver, or publish them as views if configured."""
    if warehouse.config.gold_as_views:
        publish_views(warehouse)
    else:
        write_gold(warehouse, build_provider_days(warehouse))


def write_gold(warehouse: Warehouse, provider_days: DataFrame) -> None:
    """Write the provider days and their summaries, staging all tables before publishing any."""
    with _stage_gold(warehouse, provider_days, {}):
        logger.info("gold: publishing the new tables")


def run_gold_audited(
    warehouse: Warehouse, guards: Guards | None = None
) -> RebuildResult:
    """Rebuild the gold tables from silver and publish them only if provider-day keys are unique.

    A rebuild that is rejected or fails during computation leaves the live tables unchanged. A
    failure during publishing is raised, and the next run completes the pending publish first.
    """
    duplicate_count = None
    try:
        with _stage_gold(
            warehouse, build_provider_days(warehouse), guards or {}
        ) as staged_df:
            if (
                duplicate_count := staged_df.groupBy(*PROVIDER_DAY_KEY)
                .count()
                .filter("count > 1")
                .count()
            ):
                raise _BuildRejectedError
    except _BuildRejectedError:
        logger.warning(
            "gold: rejected, as %d provider days occur more than once", duplicate_count
        )
        return RebuildResult("rejected", duplicate_count)
    except (PySparkException, Py4JJavaError) as error:
        if duplicate_count is not None:
            raise
        logger.error("gold: the rebuild failed: %s", error)
        return RebuildResult("failed", None)
    return RebuildResult("published", 0)


def write_provider_days(warehouse: Warehouse, provider_days: DataFrame) -> None:
    """Write ``daily_provider_metrics``, partitioned by date if configured."""
    warehouse.gold_db.create()
    warehouse.provider_days.create_as(provider_days)


def build_provider_days(warehouse: Warehouse) -> DataFrame:
    """Build daily provider metrics from the stored silver tables."""
    return gold.daily_provider_metrics(
        *(table.read() for table in warehouse.silver_tables)
    )


def publish_views(warehouse: Warehouse) -> None:
    """Publish the four gold tables as non-materialized views that always reflect silver."""
    silver_identifiers = (table.identifier for table in warehouse.silver_tables)
    provider_days = warehouse.provider_days
    warehouse.gold_db.create()
    provider_days.create_view(gold.daily_provider_metrics_sql(*silver_identifiers))
    sql_builders = (gold.agg_daily_metrics_sql, gold.BY_PROVIDER.sql, gold.BY_STATE.sql)
    for name, build_sql in zip(SUMMARY_BUILDERS, sql_builders, strict=True):
        warehouse.gold_db.table(name).create_view(build_sql(provider_days.identifier))


def register_gold(warehouse: Warehouse) -> None:
    """Register the gold views or existing gold tables in a new catalog."""
    spark = warehouse.spark
    provider_days = warehouse.provider_days
    if warehouse.config.gold_as_views and not spark.catalog.tableExists(
        provider_days.identifier
    ):
        publish_views(warehouse)
    # An empty partitioned table has no files to infer its schema from.
    if provider_days.name in warehouse.gold_db.attach():
        provider_days.declare_like(build_provider_days(warehouse))


def refresh_gold(warehouse: Warehouse, updates_df: DataFrame) -> DataFrame:
    """Upsert late-arriving and corrected bronze staffing rows into the fact and stored gold tables.

    The dimensions must be unchanged since gold was built. Only the changed dates are rewritten and
    only their months are reread; nothing is written if no provider day changes.
    Returns ``added_days`` and ``replaced_days`` for each affected provider.
    """
    spark = warehouse.spark
    table = warehouse.provider_days
    changes_df = merge_into_silver(warehouse, STAFFING, updates_df)

    # Use the incoming keys rather than the merge result so a retry completes an interrupted run.
    keys_df = storage.materialize(
        clean(updates_df, STAFFING, []).dropna().toDF("provider_id", "date")
    )
    [dates] = collect_distinct_dates(keys_df, "date")
    keys_df = broadcast_if_small(keys_df)

    def filter_to_incoming_keys(df: DataFrame) -> DataFrame:
        return df.filter(date_in_predicate("date", dates)).join(
            keys_df, PROVIDER_DAY_KEY, "semi"
        )

    table.recover()
    rebuilt_df = storage.materialize(
        filter_to_incoming_keys(build_provider_days(warehouse))
    )
    existing_df = filter_to_incoming_keys(table.read())
    upserts_df = storage.materialize(
        join_null_safe(rebuilt_df, existing_df, rebuilt_df.columns, "anti")
    )

    state_path = f"{warehouse.config.state_dir}/gold/unsummarised_dates.txt"
    [changed_dates] = collect_distinct_dates(upserts_df, "date")
    stale_dates = changed_dates.union(
        map(date.fromisoformat, (storage.read_state(spark, state_path) or "").split())
    )
    if changed_dates:
        storage.write_state(spark, state_path, " ".join(map(str, stale_dates)))
        replace_keys(
            table, upserts_df.select(*PROVIDER_DAY_KEY), upserts_df, changed_dates
        )
    if stale_dates:
        _refresh_summaries(warehouse, stale_dates)
        storage.write_state(spark, state_path, "")

    return (
        changes_df.withColumnRenamed("work_date", "date")
        .join(rebuilt_df, PROVIDER_DAY_KEY, "semi")
        .groupBy("provider_id")
        .agg(
            count_if(col("action") == "inserted").alias("added_days"),
            count_if(col("action") == "updated").alias("replaced_days"),
        )
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return row count, RN hours and mean ratios per gold table. Only the hours should match."""
    summary_columns = ("total_rn_hours", "avg_hrs_per_res", "avg_occupancy_rate")
    measures = {
        "daily_provider_metrics": ("rn_hrs", "hrs_per_res", "occupancy_rate"),
        "agg_daily_metrics": ("rn_hours", "hrs_per_res", "occupancy_rate"),
        "agg_provider_metrics": summary_columns,
        "agg_state_metrics": summary_columns,
    }
    totals = {
        name: warehouse.gold_db.table(name)
        .read()
        .selectExpr(
            "count(*) AS row_count",
            f"sum({hours}) AS rn_hours",
            f"avg({hrs_per_res}) AS mean_hrs_per_res",
            f"avg({occupancy}) AS mean_occupancy_rate",
        )
        for name, (hours, hrs_per_res, occupancy) in measures.items()
    }
    return union_labelled("table_name", totals)


@contextmanager
def _stage_gold(
    warehouse: Warehouse, provider_days: DataFrame, guards: Guards
) -> Iterator[DataFrame]:
    """Stage all gold tables, yield the new provider days, and publish unless the block raises."""
    warehouse.gold_db.create()
    with warehouse.provider_days.change() as transaction:

        def apply_guard(table: Table, df: DataFrame) -> DataFrame:
            return guards[table.name](df) if table.name in guards else df

        def stage_table(table: Table, df: DataFrame) -> DataFrame:
            return transaction.create(table, table.clustered(apply_guard(table, df)))

        # The join colocates each provider's rows, so partial aggregation here reduces the shuffle.
        # If the rows were read back by date, each task would see a provider only once.
        with storage.spooled(
            apply_guard(warehouse.provider_days, provider_days)
        ) as by_provider_df:
            should_cluster = by_provider_df.count() <= MAX_CLUSTERED_DAYS
            df = (
                warehouse.provider_days.clustered(by_provider_df)
                if should_cluster
                else by_provider_df
            )
            staged_df = transaction.create(warehouse.provider_days, df)
            monthly_sums_df = stage_table(
                warehouse.provider_months, gold.provider_month_sums(by_provider_df)
            )
        _write_summaries(
            warehouse, stage_table, gold.BY_DATE.of(staged_df), monthly_sums_df
        )
        yield staged_df


def _refresh_summaries(warehouse: Warehouse, dates: set[date]) -> None:
    """Recompute summaries for the given dates and their months, and backfill missing months."""
    provider_days = warehouse.provider_days.read()
    monthly_table = warehouse.provider_months
    monthly_table.declare_like(gold.provider_month_sums(provider_days))
    [period_dates] = collect_distinct_dates(
        date_spine(warehouse.spark, warehouse.config.period), "date"
    )
    up_to_date_months = set(monthly_table.partitions()) - {
        day.replace(day=1) for day in dates
    }
    pending_dates = [
        day for day in period_dates if day.replace(day=1) not in up_to_date_months
    ]
    monthly_table.overwrite_partitions(
        gold.provider_month_sums(
            provider_days.filter(date_in_predicate("date", pending_dates))
        )
    )

    refreshed_df = gold.BY_DATE.of(
        provider_days.filter(date_in_predicate("date", dates))
    )
    existing_df = (
        warehouse.gold_db.table("agg_daily_metrics")
        .read()
        .select(*refreshed_df.columns)
    )
    daily_metrics_df = existing_df.filter(
        f"NOT {date_in_predicate('date', dates)}"
    ).union(refreshed_df)
    with warehouse.provider_days.change() as transaction:
        _write_summaries(
            warehouse, transaction.replace, daily_metrics_df, monthly_table.read()
        )


def _write_summaries(
    warehouse: Warehouse,
    write_table: Callable[[Table, DataFrame], object],
    daily_metrics_df: DataFrame,
    monthly_sums_df: DataFrame,
) -> None:
    summaries = {
        "agg_daily_metrics": daily_metrics_df.selectExpr(
            "*", *gold.rolling_averages_sql()
        ),
        "agg_provider_metrics": gold.BY_PROVIDER.folded(monthly_sums_df),
        "agg_state_metrics": gold.BY_STATE.folded(monthly_sums_df),
    }
    tasks = (
        partial(write_table, warehouse.gold_db.table(name), summaries[name])
        for name in SUMMARY_BUILDERS
    )
    concurrently(warehouse.spark, tasks)
