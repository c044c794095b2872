"""Test deleting keys from a stored table when the key set exceeds the broadcast limit."""

from __future__ import annotations

from rosterlake.datasets import STAFFING
from rosterlake.jobs.silver import overwrite_silver
from rosterlake.operators.joins import BROADCAST_LIMIT_SETTING
from rosterlake.operators.reshape import create_local_dataframe
from rosterlake.warehouse.merge import replace_keys
from tests.builders import WEEK_1, bronze_rows, make_staffing_row
from tests.comparison import assert_rows_equal


def test_replace_keys_does_not_shuffle_retained_rows(
    spark, warehouse, written_plans, configure
):
    fact_table = warehouse.silver(STAFFING)
    deleted_ids = [None, *map(str, range(1000))]
    staffing_rows = [
        make_staffing_row(provider_id, "20240401", "1")
        for provider_id in ("stays", *deleted_ids)
    ]
    overwrite_silver(warehouse, STAFFING, bronze_rows(spark, STAFFING, staffing_rows))
    configure(BROADCAST_LIMIT_SETTING, "20000")
    keys_df = create_local_dataframe(spark, zip(deleted_ids * 2), "provider_id string")
    replace_keys(fact_table, keys_df, fact_table.read([]), [WEEK_1])
    assert_rows_equal(fact_table.read().select("provider_id"), [("stays",)])
    assert "SortMergeJoin" not in written_plans[fact_table.name]
