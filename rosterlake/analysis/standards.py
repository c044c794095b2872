"""Daily staffing measured against minimum hours per resident."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from rosterlake.analysis.patterns import OCCUPIED_DAY_FILTER
from rosterlake.datasets import ROLE_HOURS_COLUMNS
from rosterlake.functions.arithmetic import safe_divide

# Prevents floating-point error from flagging a day that meets a minimum exactly.
TOLERANCE_HOURS = 1e-6


class StaffingMinimum(NamedTuple):
    """Minimum combined hours per resident day for a set of roles."""

    hrs_per_res: float
    roles: tuple[str, ...]


# Minimums from the US federal staffing rule for nursing homes, as published in 2024.
DEFAULT_MINIMUMS = {
    "rn": StaffingMinimum(0.55, ("rndon", "rnadmin", "rn")),
    "aide": StaffingMinimum(2.45, ("cna", "natrn", "medaide")),
    "total": StaffingMinimum(3.48, tuple(ROLE_HOURS_COLUMNS)),
}


def compute_staffing_shortfalls(
    staffing: DataFrame, minimums: Mapping[str, StaffingMinimum] = DEFAULT_MINIMUMS
) -> DataFrame:
    """Compute days below the minimum and total shortfall hours per provider and ``standard``.

    A day is evaluated only if it has residents and non-null hours for all roles in the standard.
    Surplus hours on one day do not offset a shortfall on another.

    A provider's days are spread over many tasks, so partial aggregation does little to reduce the
    shuffle. The standards are therefore aggregated in wide format and exploded into rows afterwards.
    """
    totals = array(*(_totals(name, minimum) for name, minimum in minimums.items()))
    return (
        staffing.filter(OCCUPIED_DAY_FILTER)
        .groupBy("provider_id")
        .agg(totals.alias("totals"))
        .select("provider_id", inline("totals"))
        .filter("days > 0")
    )


def _totals(name: str, minimum: StaffingMinimum) -> Column:
    """Build a struct of aggregates for one standard, ignoring days with null hours in its roles."""
    hours_worked = expr(
        " + ".join(ROLE_HOURS_COLUMNS[role][0] for role in minimum.roles)
    )
    residents = when(hours_worked.isNotNull(), col("num_patients"))
    shortfall = float(minimum.hrs_per_res) * col("num_patients") - hours_worked
    is_below = shortfall > TOLERANCE_HOURS
    return struct(
        lit(name).alias("standard"),
        count(hours_worked).alias("days"),
        count_if(is_below).alias("days_below"),
        F.sum(when(is_below, shortfall).otherwise(0.0)).alias("shortfall_hours"),
        safe_divide(F.sum(hours_worked), F.sum(residents)).alias("hrs_per_res"),
    )
