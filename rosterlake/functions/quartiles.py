"""Box plot quantiles and outlier fences.

Quantile ``p`` of ``n`` sorted values is interpolated at the 1-based position ``n * p + 0.5``
(Hazen's rule). Plotting libraries use this rule for box plots; Spark's ``percentile`` uses another.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, floor, get, greatest, least, lit, size, when

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
# Prevents floating-point error from flagging a value exactly on a fence as an outlier.
FENCE_TOLERANCE = 1e-9


def quantile_position(count: Column, p: float) -> Column:
    """Return the fractional position of quantile ``p``, clamped between 1 and ``count``."""
    return least(greatest(count * p + 0.5, lit(1.0)), count)


def array_quantile(sorted_values: Column, p: float) -> Column:
    """Return quantile ``p`` of an ascending array without nulls, or null if the array is empty."""
    index = quantile_position(size(sorted_values), p) - 1
    lower = get(sorted_values, floor(index).cast("int"))
    upper = get(sorted_values, ceil(index).cast("int"))
    return lower + (index - floor(index)) * (upper - lower)


def ranked_quantile(value: Column, position: Column, count: Column, p: float) -> Column:
    """Return an aggregate for quantile ``p``, given each row's sorted position and group size.

    At most two rows have a positive weight, so it aggregates map-side without buffering values.
    """
    weight = 1 - F.abs(position - quantile_position(count, p))
    return F.sum(when(weight > 0, value * weight))


def outlier_direction(value: Column, q1: Column, q3: Column) -> Column:
    """Return 'low' or 'high' for a value outside the IQR fences, otherwise null."""
    fence_offset = IQR_MULTIPLIER * (q3 - q1)
    is_low = (q1 - fence_offset) - value > FENCE_TOLERANCE
    is_high = value - (q3 + fence_offset) > FENCE_TOLERANCE
    return when(is_low, "low").when(is_high, "high")
