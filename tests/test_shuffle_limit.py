"""Tests for scaling deduplication shuffle partitions to limit the data each task sorts."""

from __future__ import annotations

import re
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rosterlake.analysis import queries as analysis
from rosterlake.audits.queries import hours_split_validation
from rosterlake.datasets import CLAIMS, PROVIDERS, STAFFING
from rosterlake.inputs import ExportTables
from rosterlake.jobs.silver import run_silver
from rosterlake.models import queries as models
from rosterlake.session import SCAN_LIMIT_SETTING
from rosterlake.streaming.history import BronzeStreamConsumer
from rosterlake.streaming.runner import await_all
from rosterlake.warehouse import Warehouse
from tests.builders import (
    WEEK_1,
    WEEK_2,
    make_arrow_table,
    claim,
    seed_bronze,
    provider,
    make_staffing_row,
)
from tests.comparison import physical_plan

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Synthetic history: provider n reports 99 RN hours for a day, and a week later corrects them to n.
PROVIDER_NUMBERS = range(100)
ZERO_HOURS = {name: "0" for name in STAFFING.raw_names if name.startswith("hrs_")}
STAFFING_ROWS = [
    ZERO_HOURS | make_staffing_row(str(n), "20240401", str(hours), ingest_date)
    for n in PROVIDER_NUMBERS
    for hours, ingest_date in ((99, WEEK_1), (n, WEEK_2))
]


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure(SHUFFLE_PARTITIONS_KEY, "2")
    configure(ADVISORY_PARTITION_SIZE_KEY, "64m")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    configure("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    configure("spark.sql.files.maxPartitionBytes", "128m")
    configure("spark.sql.files.openCostInBytes", "4m")


@pytest.fixture
def worth_tasks(configure) -> Callable[[str | Path, int], None]:
    """Return a function that lowers the scan limit so a directory's files need N shuffle tasks."""

    def set_scan_limit(directory: str | Path, num_tasks: int) -> None:
        files = Path(str(directory).removeprefix("file:")).rglob("*.parquet")
        total_bytes = sum(file.stat().st_size for file in files)
        configure(SCAN_LIMIT_SETTING, str(2 * total_bytes // num_tasks + 1))

    return set_scan_limit


@pytest.fixture
def export(tmp_path, worth_tasks) -> str:
    """Create an export whose staffing data needs six tasks, at a path that needs URI escaping."""
    export_dir = tmp_path / "100% of it"
    provider_rows = [provider(str(n)) for n in PROVIDER_NUMBERS]
    for dataset, rows in {
        STAFFING: STAFFING_ROWS,
        PROVIDERS: provider_rows,
        CLAIMS: [claim("0")],
    }.items():
        table_dir = export_dir / f"{dataset.bronze_table}.parquet"
        table_dir.mkdir(parents=True)
        arrow_table = make_arrow_table(rows, dataset.bronze_schema).select(
            list(rows[0])
        )
        pq.write_table(arrow_table, table_dir / "0.parquet")
    worth_tasks(export_dir / f"{STAFFING.bronze_table}.parquet", 6)
    return str(export_dir)


@pytest.fixture
def loaded(warehouse) -> Warehouse:
    seed_bronze(warehouse, STAFFING_ROWS)
    return warehouse


@pytest.fixture
def silver_plans(written_plans, monkeypatch) -> dict[str, str]:
    """Like ``written_plans``, but build tables sequentially because plans are read from stdout."""

    def run_sequentially(_spark, actions):
        return [action() for action in actions]

    monkeypatch.setattr("rosterlake.jobs.silver.concurrently", run_sequentially)
    return written_plans


def count_version_tasks(plan: str) -> int:
    [num_tasks] = re.findall(
        r"hashpartitioning\(provider_id#\d+, work_date#\d+, (\d+)\)", plan
    )
    return int(num_tasks)


def test_task_count_scales_with_input_size(spark, export):
    assert (
        count_version_tasks(physical_plan(hours_split_validation(spark, export))) == 6
    )
    table_dir = Path(export, f"{STAFFING.bronze_table}.parquet")
    for i in range(1, 5):
        (table_dir / f"{i}.parquet").write_bytes((table_dir / "0.parquet").read_bytes())
    violations_df = hours_split_validation(spark, export)
    assert count_version_tasks(physical_plan(violations_df)) == 30
    actual = [
        (int(row.provider_id), row.role, row.total_hours)
        for row in violations_df.collect()
    ]
    assert sorted(actual) == [(n, "rn", n) for n in PROVIDER_NUMBERS if n]


def test_aqe_does_not_coalesce_to_single_partition(spark, tmp_path, worth_tasks):
    # Use enough rows that the data is larger than the Parquet footer.
    rows = [make_staffing_row(str(n), "20240401", str(n)) for n in range(5000)]
    file = tmp_path / f"{STAFFING.bronze_table}.parquet"
    pq.write_table(
        make_arrow_table(rows, STAFFING.bronze_schema), file, compression="zstd"
    )
    worth_tasks(tmp_path, 6)
    assert ExportTables(spark, str(tmp_path)).clean(STAFFING).rdd.getNumPartitions() > 1
    assert int(spark.conf.get(ADVISORY_PARTITION_SIZE_KEY)) == 2 * int(
        spark.conf.get(SCAN_LIMIT_SETTING)
    )


@pytest.mark.parametrize(
    ("name", "given", "used"),
    [(SHUFFLE_PARTITIONS_KEY, "50", 50), (INITIAL_PARTITIONS_KEY, "3", 6)],
)
def test_partition_count_never_decreases(spark, export, configure, name, given, used):
    configure(name, given)
    assert (
        count_version_tasks(physical_plan(ExportTables(spark, export).clean(STAFFING)))
        == used
    )


def test_small_input_leaves_shuffle_config_unchanged(spark, export, configure):
    configure(SCAN_LIMIT_SETTING, str(16 * 2**20))
    ExportTables(spark, export).clean(STAFFING)
    assert (
        spark.conf.get(SHUFFLE_PARTITIONS_KEY),
        spark.conf.get(ADVISORY_PARTITION_SIZE_KEY),
    ) == ("2", "64m")


def test_micro_batch_scales_shuffle_partitions_to_input_files(loaded, worth_tasks):
    worth_tasks(loaded.bronze(STAFFING).location, 6)
    batch_stats = []

    def record_batch(batch_df):
        batch_stats.append(
            (batch_df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY), batch_df.count())
        )

    await_all(
        BronzeStreamConsumer(
            loaded, STAFFING, "probe", record_batch, lambda _dates: None
        ).start(None, 100)
    )
    assert batch_stats == [("6", len(STAFFING_ROWS))]


def test_full_build_scales_fact_table_shuffle_partitions(
    loaded, worth_tasks, silver_plans
):
    worth_tasks(loaded.bronze(STAFFING).location, 6)
    run_silver(loaded, "full")
    assert count_version_tasks(silver_plans[STAFFING.silver_table]) == 6
    silver_rows = loaded.silver(STAFFING).read().collect()
    assert sorted(row.hrs_registered_nurses for row in silver_rows) == list(
        PROVIDER_NUMBERS
    )


def test_incremental_build_sizes_shuffle_from_selected_ingest_dates(
    loaded, worth_tasks, silver_plans
):
    worth_tasks(f"{loaded.bronze(STAFFING).location}/ingest_date={WEEK_2}", 6)
    run_silver(loaded, "incremental", WEEK_2)
    assert count_version_tasks(silver_plans[STAFFING.silver_table]) == 6
    silver_rows = loaded.silver(STAFFING).read().collect()
    assert sorted(row.hrs_registered_nurses for row in silver_rows) == list(
        PROVIDER_NUMBERS
    )


def test_profile_clustering_scales_deduplication_tasks(spark, export, monkeypatch):
    # Clustering checkpoints the profiles, which would hide their plan.
    monkeypatch.setattr(models, "cluster_profiles", lambda profiles: profiles)
    profiles_df = models.staffing_profile_clusters(spark, export)
    assert count_version_tasks(physical_plan(profiles_df)) == 6
    actual = {int(row.provider_id): row.rn for row in profiles_df.collect()}
    assert actual == {n: n / 10 for n in PROVIDER_NUMBERS}


def test_shortfall_report_scales_deduplication_tasks(spark, export):
    shortfalls_df = analysis.minimum_staffing_shortfalls(spark, export)
    assert count_version_tasks(physical_plan(shortfalls_df)) == 6
    rn_shortfalls = shortfalls_df.filter("standard = 'rn' AND days_below > 0").collect()
    shortfall_by_provider = {
        int(row.provider_id): row.shortfall_hours for row in rn_shortfalls
    }
    assert shortfall_by_provider == pytest.approx({n: 5.5 - n for n in range(6)})


def test_role_mix_report_scales_deduplication_tasks(spark, export):
    role_mix_df = analysis.staffing_mix_by_role(spark, export)
    assert count_version_tasks(physical_plan(role_mix_df)) == 6
    [rn_row] = role_mix_df.filter("role = 'rn'").collect()
    assert (rn_row.total_hours, rn_row.resident_days) == (
        sum(PROVIDER_NUMBERS),
        10 * len(PROVIDER_NUMBERS),
    )


def test_standards_are_unpivoted_after_last_shuffle(spark, export):
    shortfalls_df = analysis.minimum_staffing_shortfalls(spark, export)
    plan = physical_plan(shortfalls_df)
    assert plan.rindex("Generate") < plan.index("Exchange")
    actual = {
        row.standard: row[2:]
        for row in shortfalls_df.filter("provider_id = '5'").collect()
    }
    assert actual == {
        "rn": pytest.approx((1, 1, 0.5, 0.5)),
        "aide": pytest.approx((1, 1, 24.5, 0)),
        "total": pytest.approx((1, 1, 29.8, 0.5)),
    }
