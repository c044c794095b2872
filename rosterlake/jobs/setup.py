"""Register a warehouse's databases and tables in the catalog."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from rosterlake.datasets import DATASETS
from rosterlake.jobs.gold import register_gold
from rosterlake.session import concurrently
from rosterlake.sources.dates import dim_dates
from rosterlake.warehouse import Warehouse, WarehouseConfig


def open_warehouse(spark: SparkSession, config: WarehouseConfig) -> Warehouse:
    """Return a warehouse with all tables registered, even if the session's catalog starts empty."""
    warehouse = Warehouse(spark, config)
    create_tables(warehouse)
    register_gold(warehouse)
    return warehouse


def create_tables(warehouse: Warehouse) -> None:
    """Create the three databases and register the bronze and silver tables at their locations.

    Existing files become readable without being rewritten, so this also attaches a new catalog to
    an existing warehouse. The operation is idempotent.
    """
    layer_tasks = (
        partial(declare_bronze, warehouse),
        partial(declare_silver, warehouse),
    )
    concurrently(warehouse.spark, [*layer_tasks, warehouse.gold_db.create])


def declare_bronze(warehouse: Warehouse) -> None:
    warehouse.bronze_db.create()
    for dataset in DATASETS:
        warehouse.bronze(dataset).declare(dataset.bronze_schema)


def declare_silver(warehouse: Warehouse) -> None:
    warehouse.silver_db.create()
    for dataset in DATASETS:
        warehouse.silver(dataset).declare(dataset.silver_schema)
    dates_ddl = dim_dates(warehouse.spark).schema.toNullable().toDDL()
    warehouse.dates.declare(f"{dates_ddl}, updated_at timestamp_ntz")
