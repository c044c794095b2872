"""Warehouse configuration, storage locations and table definitions."""

from __future__ import annotations

import threading
import tomllib
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rosterlake.datasets import DATASETS, STAFFING, Dataset
from rosterlake.session import limit_scan_tasks
from rosterlake.sources.dates import DEFAULT_PERIOD, Period
from rosterlake.sources.drive import DEFAULT_WATCHED_FOLDER
from rosterlake.storage import scratch_path
from rosterlake.warehouse.tables import Database, Table

# Rows loaded file by file record their source file version, so a later version can replace them.
FILE_VERSION_KEY = ("path", "version")

_namespace_lock = threading.Lock()


@dataclass(frozen=True)
class WarehouseConfig:
    """The folders, database names and reporting period of one environment."""

    warehouse_dir: str
    landing_dir: str
    state_dir: str
    catalog: str = "spark_catalog"
    bronze_db: str = "bronze"
    silver_db: str = "silver"
    gold_db: str = "gold"
    watched_folder: str = DEFAULT_WATCHED_FOLDER
    period: Period = DEFAULT_PERIOD
    partition_gold_by_date: bool = True
    gold_as_views: bool = False

    @classmethod
    def under(cls, root: str, **settings: Any) -> WarehouseConfig:
        """Create a config with all folders under ``root``, unless overridden in ``settings``."""
        folders = {
            f"{name}_dir": f"{root}/{name}"
            for name in ("warehouse", "landing", "state")
        }
        return cls(**folders | settings)

    @classmethod
    def load(cls, toml_file: str) -> WarehouseConfig:
        """Load a config from a TOML file, which may set ``root`` instead of individual folders."""
        settings = tomllib.loads(Path(toml_file).read_text(encoding="utf-8"))
        if "period" in settings:
            settings["period"] = Period(**settings["period"])
        return cls.under(**settings) if "root" in settings else cls(**settings)


class Warehouse:
    """Provides access to the configured databases and tables within a Spark session."""

    def __init__(self, spark: SparkSession, config: WarehouseConfig) -> None:
        limit_scan_tasks(spark)
        self.spark = spark
        self.config = config
        self.bronze_db, self.silver_db, self.gold_db = (
            Database(spark, config.catalog, name, config.warehouse_dir)
            for name in (config.bronze_db, config.silver_db, config.gold_db)
        )

    @classmethod
    def scratch(cls, spark: SparkSession, **settings: Any) -> Warehouse:
        """Create an empty warehouse in the shared folder, with unique database names."""
        suffix = uuid.uuid4().hex[:12]
        names = {
            f"{layer}_db": f"{layer}_{suffix}" for layer in ("bronze", "silver", "gold")
        }
        return cls(
            spark,
            WarehouseConfig.under(scratch_path(spark, "trial"), **names | settings),
        )

    @property
    def layers(self) -> dict[str, Database]:
        return {
            "bronze": self.bronze_db,
            "silver": self.silver_db,
            "gold": self.gold_db,
        }

    def bronze(self, dataset: Dataset) -> Table:
        return Table(
            self.bronze_db, dataset.bronze_table, "ingest_date", FILE_VERSION_KEY
        )

    def archive(self, dataset: Dataset) -> Table:
        """Return the archive table for bronze rows that are permanently superseded."""
        return Table(
            self.bronze_db,
            f"{dataset.bronze_table}_archive",
            "ingest_date",
            FILE_VERSION_KEY,
        )

    def silver(self, dataset: Dataset) -> Table:
        partition_by = "ingest_date" if dataset is STAFFING else None
        return self.silver_db.table(dataset.silver_table, partition_by)

    @property
    def dates(self) -> Table:
        return self.silver_db.table("dim_dates")

    @property
    def silver_tables(self) -> list[Table]:
        """The fact table and the provider, claims and date dimensions."""
        return [*map(self.silver, DATASETS), self.dates]

    @property
    def provider_days(self) -> Table:
        partition_by = "date" if self.config.partition_gold_by_date else None
        return self.gold_db.table("daily_provider_metrics", partition_by)

    @property
    def provider_months(self) -> Table:
        """The monthly sums and counts that roll up into the provider and state summaries."""
        return self.gold_db.table("provider_month_sums", "month")

    def query(
        self, sql: str, parameters: Mapping[str, Any] | Sequence[Any] | None = None
    ) -> DataFrame:
        """Run a SQL query, resolving unqualified table names against the gold database.

        ``parameters`` are bound to ``:name`` or ``?`` markers, which prevents SQL injection. Table
        names are resolved eagerly, and the session's previous database is then restored.
        """
        catalog = self.spark.catalog
        with _namespace_lock:
            previous_db = Database(
                self.spark, catalog.currentCatalog(), catalog.currentDatabase(), ""
            )
            self.spark.sql(f"USE {self.gold_db.identifier}")
            try:
                return self.spark.sql(sql, args=parameters)
            finally:
                self.spark.sql(f"USE {previous_db.identifier}")
