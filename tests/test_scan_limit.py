"""Test the scan size limit, which bounds how much data each task reads and therefore sorts."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from rosterlake.datasets import STAFFING
from rosterlake.inputs import ExportTables
from rosterlake.jobs.silver import run_silver
from rosterlake.session import limit_scan_tasks
from rosterlake.warehouse import Warehouse
from tests.builders import bronze_rows, make_staffing_row

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(autouse=True)
def sparks_own_sizes(configure):
    configure(MAX_PARTITION_BYTES_KEY, "128m")
    configure("spark.sql.files.openCostInBytes", "4m")
    configure("spark.sql.files.minPartitionNum", "1")


def test_more_files_increase_partition_count_not_size(spark, tmp_path, configure):
    table_path = tmp_path / f"{STAFFING.bronze_table}.parquet"
    staffing_df = bronze_rows(
        spark, STAFFING, [make_staffing_row(str(n), "20240401", "1") for n in range(60)]
    )
    staffing_df.repartition(6).write.parquet(str(table_path))
    max_file_bytes = max(file.stat().st_size for file in table_path.glob("*.parquet"))
    configure("spark.rosterlake.scanLimitBytes", str(max_file_bytes))
    assert (
        ExportTables(spark, str(tmp_path)).bronze(STAFFING).rdd.getNumPartitions() == 6
    )


@pytest.mark.parametrize(("given", "used"), [("128m", str(16 * 2**20)), ("1m", "1m")])
def test_warehouse_only_lowers_max_partition_bytes(spark, configure, given, used):
    configure(MAX_PARTITION_BYTES_KEY, given)
    Warehouse.scratch(spark)
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == used


def test_large_file_written_by_one_task_is_split_across_scan_tasks(
    spark, warehouse, configure
):
    configure("spark.rosterlake.scanLimitBytes", str(64 * 1024))
    limit_scan_tasks(spark)
    # Synthetic data drop: the same work date for 20,000 providers, with ids hashed to resist compression.
    template_df = bronze_rows(
        spark, STAFFING, [make_staffing_row("a", "20240401", "1")]
    ).drop("provnum")
    ids_df = spark.range(20_000).selectExpr("md5(string(id)) AS provnum")
    bronze = warehouse.bronze(STAFFING)
    bronze.overwrite(ids_df.crossJoin(template_df).coalesce(1), cluster=False)
    partition_counts = bronze.read().groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) <= 5_000
    assert run_silver(warehouse, "full").table_rows[STAFFING.silver_table] == 20_000
