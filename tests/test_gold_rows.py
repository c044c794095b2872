"""Tests for gold metrics and dashboard filters against hand-calculated expected values."""

from __future__ import annotations

from datetime import date

import pytest

from rosterlake.crosscheck import build_reference_sql
from rosterlake.dashboard import panels
from rosterlake.dashboard.page import build_page, summarise_page
from rosterlake.dashboard.selection import Selection, filter_days_by_selections
from rosterlake.datasets import CLAIMS, PROVIDERS, STAFFING
from rosterlake.inputs import ExportTables
from rosterlake.plans import gold
from rosterlake.sources.dates import Period, dim_dates
from rosterlake.storage import materialize
from tests.builders import bronze_rows, claim, provider, make_staffing_row
from tests.comparison import assert_matches_sql, assert_rows_equal

FRIDAY = date(2024, 4, 5)
SATURDAY = date(2024, 4, 6)
MONDAY = date(2024, 4, 8)


@pytest.fixture(scope="module")
def provider_days(spark):
    staffing_rows = [
        make_staffing_row("a", "20240405", "25", residents="50"),
        make_staffing_row("a", "20240406", "10", residents="0"),
        make_staffing_row("a", "20240408", "33", residents="60"),
        make_staffing_row("a", "20240701", "99"),
        make_staffing_row("no beds", "20240405", "20", residents="100"),
        make_staffing_row("no beds", "20240406", "24", residents="80"),
        make_staffing_row("no measure", "20240405", "5"),
        make_staffing_row("unregistered", "20240405", "5"),
        make_staffing_row(None, "20240405", "5"),
    ]
    provider_rows = [
        provider("a", "100", state="XA"),
        provider("no beds", "0"),
        provider("no measure"),
        provider(None),
    ]
    claim_rows = [
        *map(claim, ["a", "no beds", "unregistered", None]),
        claim("no measure", "522"),
    ]
    rows_by_dataset = {
        STAFFING: staffing_rows,
        PROVIDERS: provider_rows,
        CLAIMS: claim_rows,
    }
    bronze_dfs = (
        bronze_rows(spark, dataset, rows) for dataset, rows in rows_by_dataset.items()
    )
    return materialize(gold.build_provider_days_from_bronze(*bronze_dfs))


def test_drops_unmatched_rows_and_returns_null_on_division_by_zero(provider_days):
    assert_rows_equal(
        provider_days.select("provider_id", "date", "hrs_per_res", "occupancy_rate"),
        [
            ("a", FRIDAY, 0.5, 0.5),
            ("a", SATURDAY, None, 0.0),
            ("a", MONDAY, 0.55, 0.6),
            ("no beds", FRIDAY, 0.2, None),
            ("no beds", SATURDAY, 0.3, None),
        ],
    )


def test_daily_metrics_use_ratio_of_sums_and_rolling_averages_span_gaps(provider_days):
    assert_rows_equal(
        gold.agg_daily_metrics(provider_days).drop(*gold.CALENDAR_COLUMNS),
        [
            (FRIDAY, 150, 0.5, 45.0, 0.3, 0.5, 0.3),
            (SATURDAY, 80, 0.0, 34.0, 0.425, 0.25, 0.3625),
            (MONDAY, 60, 0.6, 33.0, 0.55, 1.1 / 3, 0.425),
        ],
    )


def test_provider_and_state_metrics_use_average_of_ratios(provider_days):
    provider_metrics_df = gold.agg_provider_metrics(provider_days).select(
        "provider_id", "avg_hrs_per_res"
    )
    assert_rows_equal(provider_metrics_df, [("a", 0.525), ("no beds", 0.25)])
    state_metrics_df = gold.agg_state_metrics(provider_days).select(
        "state", "avg_hrs_per_res", "total_beds"
    )
    assert_rows_equal(state_metrics_df, [("XA", 0.525, 300), (None, 0.25, 0)])


def test_kpi_averages_weight_days_equally(provider_days):
    assert_rows_equal(
        panels.compute_kpis(gold.BY_DATE.of(provider_days)),
        [(290, 112.0, 0.425, 1.1 / 3)],
    )


@pytest.mark.parametrize(
    "selection, kept",
    [
        (Selection(), 5),
        (Selection(start_date=MONDAY, states=[], providers=[]), 5),
        (Selection(SATURDAY, MONDAY), 3),
        (Selection(MONDAY, FRIDAY), 0),
        (Selection(weekdays_only=True, providers=["a", "a"]), 2),
        (Selection(states=["XA", None]), 3),
        (Selection(states=["X') OR ('1'='1"]), 0),
    ],
)
def test_selection_filters_rows(provider_days, selection, kept):
    assert selection.apply(provider_days).count() == kept


def test_batched_selections_match_individual_selections(spark, odd_export):
    export = ExportTables(spark, odd_export)
    provider_days_df = materialize(export.provider_days())
    selections_df = export.table("dashboard_selections")
    row_counts = dict(
        filter_days_by_selections(provider_days_df, selections_df)
        .groupBy("selection_id")
        .count()
        .collect()
    )
    for selection_id, *filter_values in selections_df.collect():
        assert Selection(*filter_values).apply(
            provider_days_df
        ).count() == row_counts.get(selection_id, 0)


def test_selection_with_no_matches_shows_only_kpis(provider_days):
    summary_df = summarise_page(
        build_page(provider_days, Selection(states=["nowhere"]))
    )
    expected_kpis = {"total_residents": 0.0, "total_rn_hours": 0.0, "hrs_per_res": None}
    assert_rows_equal(
        summary_df.drop("panel"), [*expected_kpis.items(), ("occupancy_rate", None)]
    )


def test_date_dimension(spark, odd_export):
    assert_matches_sql(dim_dates(spark), build_reference_sql("dim_dates"), odd_export)
    year_boundary_df = dim_dates(
        spark, Period(date(2023, 12, 31), date(2024, 1, 1))
    ).drop("date")
    assert_rows_equal(
        year_boundary_df,
        [
            (20231231, 2023, "Q4", 12, "Dec", 31, 52, 6, "Sun", False),
            (20240101, 2024, "Q1", 1, "Jan", 1, 1, 0, "Mon", True),
        ],
    )
    with pytest.raises(ValueError, match="before its start"):
        Period(MONDAY, FRIDAY)
