"""Test the physical plan properties that let queries scale to large inputs."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql.functions import lit, sequence

from rosterlake.dashboard import queries as dashboard
from rosterlake.dashboard.selection import Selection, filter_days_by_selections
from rosterlake.datasets import PROVIDERS, STAFFING
from rosterlake.inputs import ExportTables
from rosterlake.jobs.gold import write_provider_days
from rosterlake.jobs.silver import locate_key_partitions
from rosterlake.operators.reshape import create_local_dataframe
from rosterlake.plans import queries as tables
from rosterlake.sources.landing import LandedFiles, open_landing_zone
from rosterlake.storage import materialize
from rosterlake.warehouse import Warehouse
from tests.builders import WEEK_1, land_file
from tests.comparison import physical_plan


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure("spark.sql.maxMetadataStringLength", "10000")


@pytest.fixture
def large_export(sample_export, as_if_large) -> str:
    return sample_export("0.1")


def test_deduplication_partially_aggregates_before_single_shuffle(spark, large_export):
    plan = physical_plan(tables.clean_staffing_levels(spark, large_export))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange hashpartitioning\(provider_id.*\n.*partial_max", plan)


def test_large_file_listing_does_not_shuffle_records(spark, tmp_path):
    land_file(tmp_path, PROVIDERS, WEEK_1, "State\nXA")
    synthetic_listing_df = spark.range(100_000).selectExpr(
        f"'raw/{PROVIDERS.name}.csv/ingest_date={WEEK_1}/' || id AS path",
        f"repeat('note,', id % 50) || '{','.join(PROVIDERS.raw_names)}' AS header",
    )
    landed_files = LandedFiles(
        synthetic_listing_df, open_landing_zone(spark, str(tmp_path)).lines
    )
    plan = physical_plan(landed_files.records(PROVIDERS))
    assert "FileScan csv" in plan
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 2
    assert plan.count("from_csv") == 1


def test_large_selection_does_not_shuffle_provider_days(spark, odd_export):
    export = ExportTables(spark, odd_export)
    provider_ids = sequence(lit(1), lit(50_000)).cast("array<string>")
    selection_df = (
        export.table("dashboard_selections")
        .limit(1)
        .withColumn("providers", provider_ids)
    )
    plan = physical_plan(
        filter_days_by_selections(materialize(export.provider_days()), selection_df)
    )
    assert plan.count("Exchange") == plan.count("BroadcastExchange")


def test_reconciliation_scans_and_aggregates_only_affected_keys(
    spark, warehouse, as_if_large
):
    keys_df = create_local_dataframe(
        spark, [("a", date(2024, 4, 2))], "provider_id string, work_date date"
    )
    history_dfs = warehouse.bronze(STAFFING).read(), warehouse.silver(STAFFING).read()
    plan = physical_plan(locate_key_partitions(*history_dfs, STAFFING, keys_df))
    assert "EqualTo(workdate,20240402)" in plan
    assert "EqualTo(work_date,2024-04-02)" in plan
    assert plan.rindex("Aggregate") < plan.index("LeftSemi")


def test_provider_days_push_down_date_filter_and_prune_columns(spark, large_export):
    plan = physical_plan(tables.daily_provider_metrics(spark, large_export))
    [scan] = (line for line in plan.splitlines() if "daily_staffing_raw" in line)
    assert "GreaterThanOrEqual(workdate,20240401)" in scan
    assert "hrs_rn:string,loaded_at" in scan


def test_only_calendar_is_broadcast_for_large_inputs(spark, large_export):
    plan = physical_plan(tables.daily_provider_metrics(spark, large_export))
    calendar_broadcasts = re.findall(
        r"BroadcastExchange.*\n(?:.*(?:Project|Filter).*\n)*.*Range \(", plan
    )
    assert len(calendar_broadcasts) == plan.count("BroadcastExchange") > 0
    assert "Python" not in plan


def test_daily_metrics_aggregate_by_date_before_single_partition_shuffle(
    spark, large_export
):
    plan = physical_plan(tables.agg_daily_metrics(spark, large_export))
    assert plan.count("SinglePartition") == 1
    assert re.search(r"SinglePartition.*\n.*HashAggregate\(keys=\[date#", plan)


def test_selections_use_equi_join(spark, large_export):
    plan = physical_plan(dashboard.filtered_provider_metrics(spark, large_export))
    assert not re.search("NestedLoop|Cartesian", plan)


def test_top_n_avoids_global_sort(spark, large_export):
    plan = physical_plan(dashboard.top_providers_by_rn_hours(spark, large_export))
    assert "TakeOrderedAndProject(limit=10" in plan
    assert not re.search("SinglePartition|rangepartitioning", plan)


def test_selection_filters_are_pushed_down_to_file_scan(spark, odd_export):
    warehouse = Warehouse.scratch(spark, partition_gold_by_date=True)
    write_provider_days(warehouse, ExportTables(spark, odd_export).provider_days())
    selection = Selection(date(2024, 4, 2), date(2024, 4, 9), states=["XA", "XB"])
    plan = physical_plan(selection.apply(warehouse.provider_days.read()))
    assert re.search(r"PartitionFilters: \[[^]]*>= 2024-04-02", plan)
    assert "In(state, [XA,XB])" in plan
