"""Tests for shuffles in large gold table builds."""

from __future__ import annotations

from rosterlake.datasets import DATASETS
from rosterlake.jobs import gold
from rosterlake.plans.gold import build_provider_days_from_bronze
from tests.builders import seed_bronze, make_staffing_row
from tests.comparison import assert_rows_equal


def test_large_provider_days_write_skips_repartition_by_date(
    warehouse, written_plans, monkeypatch
):
    monkeypatch.setattr(gold, "MAX_CLUSTERED_DAYS", 1, raising=False)
    seed_bronze(
        warehouse,
        [
            make_staffing_row("a", "20240401", "1"),
            make_staffing_row("a", "20240402", "2"),
        ],
        a="XA",
    )
    bronze_dfs = (warehouse.bronze(dataset).read() for dataset in DATASETS)
    gold.write_gold(warehouse, build_provider_days_from_bronze(*bronze_dfs))
    assert "Exchange" not in written_plans[warehouse.provider_days.name]
    assert len(warehouse.provider_days.partitions()) == 2
    assert_rows_equal(
        gold.compute_control_totals(warehouse).select("rn_hours"), [(3.0,)] * 4
    )
