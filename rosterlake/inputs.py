"""Input sources for the reports: a warehouse's stored tables, or an export.

An export is a directory with one ``<table>.parquet`` per bronze, drive or control table. It lets
reports run without building a warehouse first. Every ``queries`` module exposes its reports
as functions that take a Spark session and one of these sources.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterlake.datasets import DATASETS, STAFFING, VERSION_COLUMNS, Dataset
from rosterlake.plans import gold, silver
from rosterlake.session import limit_scan_tasks
from rosterlake.sources.dates import DEFAULT_PERIOD, Period
from rosterlake.sources.drive import CHANGE_SCHEMA, FILE_SCHEMA
from rosterlake.sources.landing import LandedFiles, from_texts, open_landing_zone
from rosterlake.storage import escape_glob
from rosterlake.warehouse import Warehouse

# The path of an export directory, or a warehouse.
Source = str | Warehouse

SCHEMAS = {
    **{dataset.bronze_table: dataset.bronze_schema for dataset in DATASETS},
    "drive_files": FILE_SCHEMA,
    "drive_changes": CHANGE_SCHEMA,
    "landing_files": "path string, content string",
    "ingest_runs": (
        "run_id bigint, run_time timestamp_ntz, full_refresh boolean, persist_state boolean"
    ),
    "dashboard_selections": (
        "selection_id bigint, start_date date, end_date date, weekdays_only boolean, "
        "states array<string>, providers array<string>"
    ),
}


def open_tables(spark: SparkSession, source: Source) -> Tables:
    return (
        StoredTables(source)
        if isinstance(source, Warehouse)
        else ExportTables(spark, source)
    )


class Tables(ABC):
    """Base class for report inputs. By default, silver and gold rows are computed from bronze."""

    period: Period = DEFAULT_PERIOD

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Read one of the tables in ``SCHEMAS``."""

    def bronze(self, dataset: Dataset) -> DataFrame:
        return self.table(dataset.bronze_table)

    def landed(self) -> LandedFiles:
        """Return the files in the landing zone."""
        return from_texts(self.table("landing_files"))

    def clean(
        self, dataset: Dataset, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the dataset's silver rows, projected to the key and ``columns`` if given."""
        return silver.clean(self.bronze(dataset), dataset, columns)

    def staffing_in_period(self, columns: Sequence[str]) -> DataFrame:
        """Return the key and ``columns`` of the silver staffing rows in the reporting period."""
        return silver.clean_staffing_in_period(
            self.bronze(STAFFING), self.period, columns
        )

    def provider_days(self) -> DataFrame:
        """Return the rows of the gold table ``daily_provider_metrics``."""
        return gold.build_provider_days_from_bronze(
            *map(self.bronze, DATASETS), self.period
        )

    def provider_metrics(self) -> DataFrame:
        """Return the rows of the gold table ``agg_provider_metrics``."""
        return gold.agg_provider_metrics(self.provider_days())

    def daily_metrics(self) -> DataFrame:
        """Return the rows of the gold table ``agg_daily_metrics``."""
        return gold.agg_daily_metrics(self.provider_days())

    def state_metrics(self) -> DataFrame:
        """Return the rows of the gold table ``agg_state_metrics``."""
        return gold.agg_state_metrics(self.provider_days())

    def summaries(self) -> gold.GoldAggregates:
        """Return all three gold aggregates from one shared computation."""
        return gold.build_aggregates(self.provider_days())

    def as_of(self, cutoff: date) -> Tables:
        """Return a view of these inputs that excludes bronze rows ingested after ``cutoff``."""
        return _AsOfTables(self, cutoff)


class ExportTables(Tables):
    """Report inputs read from an export's Parquet files."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        limit_scan_tasks(spark)
        self.spark = spark
        self.data_dir = data_dir

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            escape_glob(self.path(name))
        )


class StoredTables(Tables):
    """Report inputs read from a warehouse's landing zone and tables, avoiding recomputation."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.period = warehouse.config.period

    def landed(self) -> LandedFiles:
        return open_landing_zone(
            self.warehouse.spark, self.warehouse.config.landing_dir
        )

    def table(self, name: str) -> DataFrame:
        if name not in self.warehouse.bronze_db.table_names():
            raise ValueError(
                f"the warehouse has no table {name}; run this report on an export"
            )
        return self.warehouse.bronze_db.table(name).read()

    def clean(
        self, dataset: Dataset, columns: Sequence[str] | None = None
    ) -> DataFrame:
        names = (
            [*dataset.names, *VERSION_COLUMNS]
            if columns is None
            else [*dataset.key, *columns]
        )
        return self.warehouse.silver(dataset).read().select(*names)

    def staffing_in_period(self, columns: Sequence[str]) -> DataFrame:
        in_period = col("work_date").between(self.period.start, self.period.end)
        return self.clean(STAFFING, columns).filter(in_period)

    def provider_days(self) -> DataFrame:
        return self.warehouse.provider_days.read().select(*gold.PROVIDER_DAY_COLUMNS)

    def provider_metrics(self) -> DataFrame:
        return self.warehouse.gold_db.table("agg_provider_metrics").read()

    def daily_metrics(self) -> DataFrame:
        return self.warehouse.gold_db.table("agg_daily_metrics").read()

    def state_metrics(self) -> DataFrame:
        return self.warehouse.gold_db.table("agg_state_metrics").read()

    def summaries(self) -> gold.GoldAggregates:
        return gold.GoldAggregates(
            self.daily_metrics(), self.provider_metrics(), self.state_metrics()
        )


class _AsOfTables(Tables):
    def __init__(self, current_tables: Tables, cutoff: date) -> None:
        self.present = current_tables
        self.cutoff = cutoff
        self.period = current_tables.period

    def table(self, name: str) -> DataFrame:
        return self.present.table(name)

    def bronze(self, dataset: Dataset) -> DataFrame:
        return self.present.bronze(dataset).filter(col("ingest_date") <= self.cutoff)
