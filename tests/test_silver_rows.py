"""Tests for which record silver deduplication keeps for each key."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest

from rosterlake.datasets import CLAIMS, DATASETS, PROVIDERS, STAFFING
from rosterlake.inputs import ExportTables
from rosterlake.plans.silver import clean, clean_staffing_in_period
from rosterlake.sources.dates import DEFAULT_PERIOD
from tests.builders import WEEK_1, WEEK_2, bronze_rows, claim, make_staffing_row
from tests.comparison import assert_rows_equal

APRIL_1 = date(2024, 4, 1)
RN_HOURS_COLUMNS = ["hrs_registered_nurses"]


def test_declared_column_counts_by_type():
    type_counts = [
        Counter(field.conversion.sql_type for field in ds.fields) for ds in DATASETS
    ]
    assert type_counts == [
        {"double": 24, "string": 7, "int": 1, "date": 1},
        {"int": 48, "double": 27, "string": 26, "date": 2},
        {"string": 11, "double": 3, "int": 2, "date": 1},
    ]


def test_deduplication_orders_by_load_time_then_ingest_date_then_values(spark):
    reload_time = datetime(2024, 8, 1)
    rows = [
        make_staffing_row("by load", "20240401", "1", WEEK_1, loaded_at=reload_time),
        make_staffing_row("by load", "20240401", "2", WEEK_2),
        make_staffing_row("by drop", "20240401", "2", WEEK_1, loaded_at=reload_time),
        make_staffing_row("by drop", "20240401", None, WEEK_2, loaded_at=reload_time),
        make_staffing_row("by number", "20240401", "9"),
        make_staffing_row("by number", "20240401", "10"),
        make_staffing_row("by earlier column", "20240401", "1", city="Oak"),
        make_staffing_row("by earlier column", "20240401", "2", city=None),
    ]
    expected = {
        "by load": 1.0,
        "by drop": None,
        "by number": 10.0,
        "by earlier column": 1.0,
    }
    for input_rows in (rows, rows[::-1] * 2):
        deduped_df = clean(
            bronze_rows(spark, STAFFING, input_rows), STAFFING, RN_HOURS_COLUMNS
        )
        assert_rows_equal(deduped_df.drop("work_date"), expected.items())


def test_key_matching_is_exact_and_null_safe(spark):
    provider_ids = ["01A", "1A", "01a", "01A ", None]
    rows = [
        make_staffing_row(provider_id, day, "1")
        for provider_id in provider_ids
        for day in ("20240401", "soon", None)
    ]
    deduped_df = clean(bronze_rows(spark, STAFFING, rows), STAFFING, RN_HOURS_COLUMNS)
    assert_rows_equal(
        deduped_df,
        [
            (provider_id, day, 1.0)
            for provider_id in provider_ids
            for day in (APRIL_1, None)
        ],
    )


def test_measure_code_formats_normalize_to_same_key(spark):
    rows = [
        claim("a", code, str(n))
        for n, code in enumerate(["521", "0521", " 521", "521.0"])
    ]
    deduped_df = clean(bronze_rows(spark, CLAIMS, rows), CLAIMS, ["observed_score"])
    assert_rows_equal(deduped_df, [("a", 521, 3.0)])


@pytest.mark.parametrize(
    "dataset, columns",
    [(STAFFING, ["provider_city"]), (PROVIDERS, ["qm_rating"]), (CLAIMS, [])],
    ids=["before the key", "after the key", "key only"],
)
def test_cleaning_column_subset_matches_clean_then_select(
    spark, odd_export, dataset, columns
):
    export = ExportTables(spark, odd_export)
    expected_df = export.clean(dataset).select(*dataset.key, *columns)
    assert_rows_equal(export.clean(dataset, columns), expected_df)


def test_cleaning_period_matches_clean_then_filter(spark, odd_export):
    raw_df = ExportTables(spark, odd_export).bronze(STAFFING)
    in_period = "work_date BETWEEN '2024-04-01' AND '2024-06-30'"
    expected_df = clean(raw_df, STAFFING, RN_HOURS_COLUMNS).filter(in_period)
    assert_rows_equal(
        clean_staffing_in_period(raw_df, DEFAULT_PERIOD, RN_HOURS_COLUMNS), expected_df
    )
