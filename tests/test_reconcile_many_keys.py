"""Test reconciling data drops whose key set exceeds the broadcast limit."""

from __future__ import annotations

from rosterlake.datasets import STAFFING
from rosterlake.jobs.silver import reconcile_drops
from rosterlake.operators.joins import BROADCAST_LIMIT_SETTING
from tests.builders import WEEK_1, WEEK_2, seed_bronze, make_staffing_row
from tests.comparison import assert_rows_equal


def test_reconciliation_does_not_shuffle_full_rows_for_key_join(
    warehouse, written_plans, configure
):
    ids = [None, *map(str, range(1000))]
    initial_rows = [
        make_staffing_row(provider_id, None, "1", WEEK_1) for provider_id in ids
    ]
    seed_bronze(
        warehouse,
        [
            *initial_rows,
            *(make_staffing_row(provider_id, "?", "2", WEEK_2) for provider_id in ids),
        ],
    )
    configure(BROADCAST_LIMIT_SETTING, "20000")
    reconcile_drops(warehouse, STAFFING, [WEEK_2])
    silver_df = (
        warehouse.silver(STAFFING).read().select("provider_id", "hrs_registered_nurses")
    )
    assert_rows_equal(silver_df, [(provider_id, 2.0) for provider_id in ids])
    assert "SortMergeJoin" not in written_plans[STAFFING.silver_table]
