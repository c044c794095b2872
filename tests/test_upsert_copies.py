"""Tests that a streaming upsert avoids checkpointing and reshuffling full rows."""

from __future__ import annotations

from rosterlake.datasets import STAFFING
from rosterlake.streaming.runner import await_all
from rosterlake.streaming.silver import start_silver_upsert
from tests.builders import WEEK_1, WEEK_2, seed_bronze, make_staffing_row
from tests.comparison import assert_rows_equal


def test_upsert_does_not_checkpoint_or_reshuffle_full_rows(
    warehouse, written_plans, monkeypatch
):
    fact_table = warehouse.silver(STAFFING)
    checkpointed_columns = set()
    dataframe_cls = type(fact_table.read())
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        checkpointed_columns.update(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    seed_bronze(
        warehouse,
        [
            make_staffing_row("a", None, "1", WEEK_1),
            make_staffing_row("a", None, "2", WEEK_2),
        ],
    )
    await_all(start_silver_upsert(warehouse, STAFFING))
    assert_rows_equal(fact_table.read().select("hrs_registered_nurses"), [(2.0,)])
    assert "hrs_registered_nurses" not in checkpointed_columns
    assert "Exchange" not in written_plans[fact_table.name]
