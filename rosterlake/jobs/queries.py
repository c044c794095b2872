"""Run the jobs in isolation against an export.

Each query uses a new scratch warehouse in the shared directory, so production tables are not
affected. Results are read back from the written files.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.types import StructType

from rosterlake.dashboard.page import build_default_page, summarise_page
from rosterlake.datasets import DATASETS
from rosterlake.inputs import ExportTables, StoredTables
from rosterlake.jobs import bronze, gold, ingest, silver
from rosterlake.jobs.common import Mode
from rosterlake.jobs.setup import declare_bronze, declare_silver
from rosterlake.storage import qualify_path
from rosterlake.warehouse import Warehouse, inventory

# Example ad hoc query: staffing for one ownership type, by state and quality rating.
STAFFING_BY_OWNERSHIP_SQL = """
    SELECT state, qm_rating,
           count(DISTINCT provider_id) AS providers,
           count(*) AS provider_days,
           sum(rn_hrs) AS rn_hours,
           avg(hrs_per_res) AS avg_hrs_per_res
    FROM daily_provider_metrics
    WHERE date BETWEEN :start_date AND :end_date AND ownership_type = :ownership
    GROUP BY state, qm_rating
"""
STAFFING_BY_OWNERSHIP_PARAMETERS = {
    "start_date": date(2024, 5, 1),
    "end_date": date(2024, 6, 30),
    "ownership": "Non profit - Residents' trust",
}


def ingest_full_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2024, 8, 12, 6)
) -> DataFrame:
    """Ingest every CSV file in the watched folder and return one row per landing path."""
    files_df = ExportTables(spark, data_dir).table("drive_files")
    manifest_df = ingest.run_ingest(
        Warehouse.scratch(spark),
        files_df,
        full_refresh=True,
        persist_state=True,
        run_time=run_time,
    )
    return manifest_df.select("path", "dataset", "file_id", "candidates", "sha256")


def ingest_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the export's scheduled ingest runs and return the latest write for each path."""
    export = ExportTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    tables = map(export.table, ("ingest_runs", "drive_files", "drive_changes"))
    ingest.replay_runs(warehouse, *tables)
    manifest_df = ingest.get_latest_manifest_entries(warehouse)
    return manifest_df.select("path", "ingest_date", "run_id", "file_id", "sha256")


def provider_sample_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy bronze history for a 5% provider sample and return totals per table and ingest date."""
    export = ExportTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    declare_bronze(warehouse)
    tables = {dataset: export.bronze(dataset) for dataset in DATASETS}
    return bronze.copy_provider_sample(tables, warehouse)


def silver_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four silver tables and return control totals per table and ingest date."""
    return silver.control_totals(
        _create_warehouse_with_silver(ExportTables(spark, data_dir))
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, then count the rows of every bronze and silver table in the catalog."""
    warehouse = _create_warehouse_with_silver(ExportTables(spark, data_dir))
    return inventory.row_counts(
        {"bronze": warehouse.bronze_db, "silver": warehouse.silver_db}
    )


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four gold tables and return one row of control totals per table."""
    warehouse = Warehouse.scratch(spark)
    gold.write_gold(warehouse, ExportTables(spark, data_dir).provider_days())
    return gold.compute_control_totals(warehouse)


def dashboard_from_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold and build the default dashboard page using only the three summary tables."""
    warehouse = Warehouse.scratch(spark)
    gold.write_gold(warehouse, ExportTables(spark, data_dir).provider_days())
    return summarise_page(build_default_page(StoredTables(warehouse).summaries()))


def gold_partitioned_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily provider metrics partitioned by date and return totals per partition."""
    warehouse = Warehouse.scratch(spark, partition_gold_by_date=True)
    gold.write_provider_days(warehouse, ExportTables(spark, data_dir).provider_days())
    return (
        warehouse.provider_days.read()
        .groupBy("date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("state").alias("state_count"),
            F.sum("num_patients").alias("num_patients"),
            F.sum("rn_hrs").alias("rn_hours"),
        )
    )


def gold_sql_with_parameters(
    spark: SparkSession,
    data_dir: str,
    sql: str = STAFFING_BY_OWNERSHIP_SQL,
    parameters: Mapping[str, Any] = STAFFING_BY_OWNERSHIP_PARAMETERS,
) -> DataFrame:
    """Write daily provider metrics and run a parameterized SQL query against them."""
    warehouse = Warehouse.scratch(spark)
    gold.write_provider_days(warehouse, ExportTables(spark, data_dir).provider_days())
    return warehouse.query(sql, parameters)


def create_warehouse_from_export(export: ExportTables) -> Warehouse:
    """Create a warehouse with external bronze tables over the export and empty silver tables."""
    spark = export.spark
    warehouse = Warehouse.scratch(spark)
    warehouse.bronze_db.create()
    for dataset in DATASETS:
        spark.catalog.createTable(
            warehouse.bronze(dataset).identifier,
            qualify_path(spark, export.path(dataset.bronze_table)),
            "parquet",
            StructType.fromDDL(dataset.bronze_schema),
        )
    declare_silver(warehouse)
    return warehouse


def _create_warehouse_with_silver(export: ExportTables) -> Warehouse:
    warehouse = create_warehouse_from_export(export)
    silver.run_silver(warehouse, Mode.FULL)
    return warehouse
