"""Tests for the number of shuffles in a fact table rebuild."""

from __future__ import annotations

from rosterlake.datasets import STAFFING
from rosterlake.jobs.silver import overwrite_silver
from tests.builders import WEEK_1, WEEK_2, bronze_rows, make_staffing_row


def test_fact_table_rebuild_shuffles_once(spark, warehouse, written_plans):
    rows = [
        make_staffing_row("a", "20240401", "1", WEEK_1),
        make_staffing_row("b", "20240401", "2", WEEK_2),
    ]
    overwrite_silver(warehouse, STAFFING, bronze_rows(spark, STAFFING, rows))
    assert warehouse.silver(STAFFING).partitions() == [WEEK_1, WEEK_2]
    assert written_plans[STAFFING.silver_table].count("Exchange") == 1
