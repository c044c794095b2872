"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from rosterlake.analysis.peers import PERCENTILES
from rosterlake.analysis.queries import approx_hours_quantiles
from rosterlake.audits.queries import approx_column_profile, approx_key_growth
from rosterlake.crosscheck import build_reference_sql
from rosterlake.datasets import DATASETS
from tests.comparison import fetch_sql_rows


@pytest.fixture(params=["sample", "odd"])
def export(request, sample_export, odd_export) -> str:
    """Return the edge-case export or a sample large enough to force sketch compression."""
    return odd_export if request.param == "odd" else sample_export("0.01")


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_one_percent(spark, export):
    values_by_state = defaultdict(list)
    for daily_row in fetch_sql_rows(
        build_reference_sql("daily_provider_metrics"), export
    ):
        if daily_row["hrs_per_res"] is not None:
            values_by_state[daily_row["state"]].append(daily_row["hrs_per_res"])
    actual = approx_hours_quantiles(spark, export).collect()
    assert {row.state for row in actual} == values_by_state.keys()
    for state, n, min_value, *estimates, max_value in actual:
        exact = np.array(values_by_state[state])
        assert (n, min_value, max_value) == (len(exact), exact.min(), exact.max())
        assert estimates == sorted(estimates)
        for percentile, estimate in zip(PERCENTILES, estimates, strict=True):
            assert (exact < estimate).sum() <= (percentile + 1) / 100 * n + 1
            assert (exact <= estimate).sum() >= (percentile - 1) / 100 * n - 1


def test_key_growth_counts_redelivered_keys_once(spark, export):
    keys_by_ingest_date = defaultdict(list)
    for row in fetch_sql_rows("FROM daily_staffing_raw", export):
        keys_by_ingest_date[row["ingest_date"]].append(
            (row["provnum"], row["workdate"])
        )

    def count_distinct(keys):
        providers = {key[0] for key in keys} - {None}
        provider_days = {k for k in keys if None not in k}
        return approx_count(len(providers)), approx_count(len(provider_days))

    expected, cumulative_keys = [], []
    for ingest_date, keys in sorted(keys_by_ingest_date.items()):
        cumulative_keys += keys
        expected.append(
            (
                ingest_date,
                len(keys),
                *count_distinct(keys),
                *count_distinct(cumulative_keys),
            )
        )
    assert sorted(map(tuple, approx_key_growth(spark, export).collect())) == expected


def test_column_profile(spark, export):
    expected = {}
    for dataset in DATASETS:
        rows = fetch_sql_rows(f"FROM {dataset.bronze_table}", export)
        for column in dataset.raw_names:
            values = [row[column] for row in rows if row[column] is not None]
            length_bounds = (
                agg_fn(map(len, values), default=None) for agg_fn in (min, max)
            )
            profile = (
                len(rows),
                len(rows) - len(values),
                *length_bounds,
                approx_count(len(set(values))),
            )
            expected[dataset.bronze_table, column] = profile
    assert {
        row[:2]: row[2:] for row in approx_column_profile(spark, export).collect()
    } == expected
