"""Dashboard filters over provider days.

A row must match every filter in a selection. The date range applies only if both bounds are set,
and null or empty lists are ignored. Values are compared as data, never interpolated into SQL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from rosterlake.operators.joins import lookup_join
from rosterlake.sources.dates import DEFAULT_PERIOD, Period


@dataclass(frozen=True)
class Selection:
    """The filters selected by a dashboard user."""

    start_date: date | None = None
    end_date: date | None = None
    weekdays_only: bool = False
    states: Sequence[str] | None = None
    providers: Sequence[str] | None = None

    def apply(self, provider_days_df: DataFrame) -> DataFrame:
        """Filter provider days by this selection. All filters support Parquet predicate pushdown."""
        filtered_df = provider_days_df
        if self.start_date and self.end_date:
            filtered_df = filtered_df.filter(
                col("date").between(self.start_date, self.end_date)
            )
        if self.weekdays_only:
            filtered_df = filtered_df.filter("is_weekday")
        for column, values in (("state", self.states), ("provider_id", self.providers)):
            if values:
                filtered_df = filtered_df.filter(col(column).isin(*values))
        return filtered_df


def filter_days_by_selections(
    provider_days_df: DataFrame,
    selections_df: DataFrame,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Return one row per provider day in the period and matching ``selection_id``.

    ``selections_df`` contains that ID and the fields of ``Selection``. Each selection is exploded
    on its most selective list: providers, else states, else dates. A single equi-join then matches
    each day to its candidate selections, and the remaining filters are applied after the join.
    """
    has_providers, has_states = (
        expr(f"coalesce(array_size({name}), 0) > 0") for name in ("providers", "states")
    )
    period_dates = sequence(lit(period.start), lit(period.end)).cast("array<string>")
    field_index = when(has_providers, 0).when(has_states, 1).otherwise(2)
    lookup_df = selections_df.select(
        "selection_id",
        "start_date",
        "end_date",
        "weekdays_only",
        (has_providers & has_states).alias("needs_state"),
        field_index.alias("field"),
        _entries(array("providers", "states", period_dates)[field_index]).alias(
            "value"
        ),
    )
    state_filters_df = selections_df.filter(has_providers).select(
        "selection_id",
        _entries(col("states")).alias("state"),
        lit(True).alias("has_state"),
    )
    join_keys_sql = (
        "posexplode(array(provider_id, state, string(date))) AS (field, value)"
    )
    candidates_df = (
        lookup_join(
            provider_days_df.selectExpr("*", join_keys_sql),
            lookup_df,
            ["field", "value"],
        )
        .filter(
            "start_date IS NULL OR end_date IS NULL OR date BETWEEN start_date AND end_date"
        )
        .filter("is_weekday OR weekdays_only IS NOT TRUE")
    )
    return (
        lookup_join(candidates_df, state_filters_df, ["selection_id", "state"], "left")
        .filter("has_state OR NOT needs_state")
        .select("selection_id", *provider_days_df.columns)
    )


def _entries(array_col: Column) -> Column:
    return explode(array_distinct(array_compact(array_col)))
