"""Detect sustained level shifts in each provider's daily RN hours.

Each series is log-transformed and adjusted for weekly seasonality, then split into the optimal
piecewise-constant segments using a penalty per changepoint and a capped loss per day (Fearnhead
and Rigaill, "Changepoint detection in the presence of outliers", 2019). The cap prevents outliers,
such as a typo or a few days without an RN, from introducing a changepoint.

Series contain only reported days, so gaps are skipped and the date range bounds their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_from_unix_date,
    expm1,
    expr,
    greatest,
    lag,
    least,
    lit,
    median,
    sort_array,
    sqrt,
    when,
)

from rosterlake.functions.arithmetic import safe_divide
from rosterlake.session import register_module_by_value

register_module_by_value(__name__)

# Converts the median absolute first difference to the standard deviation of the noise.
MEDIAN_DIFF_TO_SIGMA = 1.048
# Noise floor: a fixed roster has no noise, but a change of a few percent is still not a shift.
MIN_NOISE = 0.03
# Daily residuals are capped at this many standard deviations.
MAX_DEVIATION = 3.0
LEVEL_QUANTILES = np.linspace(0, 1, 64)
MEDIAN_POLISH_ITERATIONS = 3
# Approximate number of provider-days in each padded matrix of series.
DAYS_PER_MATRIX = 100_000


def detect_level_shifts(
    staffing_df: DataFrame,
    min_days: int = 14,
    min_change: float = 0.15,
    min_score: float = 5.0,
) -> DataFrame:
    """Find the dates on which a provider's RN hours shifted to a new, sustained level.

    Both levels must last at least ``min_days`` reported days. They must differ by at least
    ``min_change`` as a fraction of the higher level, and by at least ``min_score`` standard errors
    based on the provider's own day-to-day noise.

    Returns the first day at the new level as ``shift_date``, the typical weekday ``hours_before``
    and ``hours_after``, their ``relative_change``, the ``direction``, the ``score`` in standard
    errors, and the ``days_at_level``.
    """
    window = Window.partitionBy("provider_id").orderBy("shift_date")
    previous_level = lag("level").over(window)
    previous_days = lag("days").over(window)
    before = expm1(previous_level)
    after = expm1("level")
    standard_error = col("noise") * sqrt(1 / previous_days + 1 / col("days"))
    return (
        _summarise_segments(_build_provider_series(staffing_df), penalty=min_score**2)
        .filter(col("days") >= min_days)
        .select(
            "provider_id",
            "shift_date",
            before.alias("hours_before"),
            after.alias("hours_after"),
            safe_divide(after - before, before).alias("relative_change"),
            when(after > before, "up").otherwise("down").alias("direction"),
            (F.abs(col("level") - previous_level) / standard_error).alias("score"),
            col("days").alias("days_at_level"),
            (least(before, after) <= (1 - min_change) * greatest(before, after)).alias(
                "large"
            ),
        )
        .filter(col("large") & (col("score") >= min_score))
        .drop("large")
    )


def _build_provider_series(staffing_df: DataFrame) -> DataFrame:
    """Collect each provider's (epoch day, log hours) pairs into a sorted ``days`` array."""
    day = expr(
        "struct(unix_date(work_date) AS number, log1p(hrs_registered_nurses) AS value)"
    )
    return (
        staffing_df.filter("provider_id IS NOT NULL AND work_date IS NOT NULL")
        .filter("hrs_registered_nurses >= 0")
        .groupBy("provider_id")
        .agg(sort_array(collect_list(day)).alias("days"))
    )


def _summarise_segments(series_df: DataFrame, penalty: float) -> DataFrame:
    """Return each segment's start (``shift_date``), reported ``days`` and median ``level``."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            longest_first = batch.take(
                np.argsort(-batch["days"].value_lengths().to_numpy())
            )
            while longest_first.num_rows:
                n_series = 1 + DAYS_PER_MATRIX // len(longest_first["days"][0])
                yield _segment_series(longest_first[:n_series], penalty)
                longest_first = longest_first[n_series:]

    return (
        series_df.mapInArrow(
            segment_batches, "provider_id string, noise double, start int, value double"
        )
        .groupBy(
            "provider_id", "noise", date_from_unix_date("start").alias("shift_date")
        )
        .agg(
            count("*").alias("days"), greatest(median("value"), lit(0.0)).alias("level")
        )
    )


def _segment_series(batch: pa.RecordBatch, penalty: float) -> pa.RecordBatch:
    """Return each day's seasonally adjusted value, segment start day and series noise estimate.

    Noise is estimated from the median absolute first difference, which is robust to level shifts.
    """
    lengths = batch["days"].value_lengths().to_numpy()
    days = batch["days"].flatten()
    mask = np.arange(lengths.max()) < lengths[:, None]
    epoch_days = np.zeros(mask.shape, np.int32)
    values = np.full(mask.shape, np.nan)
    epoch_days[mask], values[mask] = days.field("number"), days.field("value")
    values -= _estimate_weekly_seasonality(epoch_days, values, mask)
    median_abs_diff = _nan_quantiles(abs(np.diff(values, append=np.nan)), 0.5)
    noise = np.fmax(MEDIAN_DIFF_TO_SIGMA * median_abs_diff, MIN_NOISE)
    starts = np.take_along_axis(
        epoch_days, _find_segment_starts(values / noise, lengths, penalty), axis=1
    )
    row_idx = np.nonzero(mask)[0]
    columns = [
        batch["provider_id"].take(row_idx),
        noise[row_idx, 0],
        starts[mask],
        values[mask],
    ]
    return pa.record_batch(columns, ["provider_id", "noise", "start", "value"])


def _estimate_weekly_seasonality(
    epoch_days: np.ndarray, values: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Estimate each day's day-of-week effect relative to the Monday-to-Friday median effect.

    Applies Tukey's median polish to a week-by-weekday table. Each week has its own level, so a
    sustained shift is not mistaken for seasonality.
    """
    week, weekday = np.divmod(epoch_days + 3, 7)
    week = np.cumsum(np.diff(week, prepend=week[:, :1]) > 0, axis=1)
    table = np.full((len(values), week.max() + 1, 7), np.nan)
    table[np.nonzero(mask)[0], week[mask], weekday[mask]] = values[mask]
    level = 0
    for _ in range(MEDIAN_POLISH_ITERATIONS):
        effect = _nan_quantiles((table - level).swapaxes(1, 2), 0.5)[:, :, 0]
        level = _nan_quantiles(table - effect[:, None], 0.5)
    baseline = _nan_quantiles(effect[:, :5], 0.5)
    effect -= np.where(np.isnan(baseline), _nan_quantiles(effect, 0.5), baseline)
    return np.take_along_axis(effect, weekday, axis=1)


def _nan_quantiles(values: np.ndarray, quantiles: np.ndarray | float) -> np.ndarray:
    """Compute quantiles along the last axis, ignoring NaN.

    Avoids ``np.nanquantile``, which would loop over the rows in Python.
    """
    ordered = np.sort(values)
    ranks = (
        np.maximum((~np.isnan(values)).sum(axis=-1, keepdims=True) - 1, 0) * quantiles
    )
    low, high = (
        np.take_along_axis(ordered, f(ranks).astype(int), -1)
        for f in (np.floor, np.ceil)
    )
    return low + (high - low) * (ranks % 1)


def _find_segment_starts(
    values: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the start index of the segment containing each value.

    ``values`` must be normalized by the noise estimate. Each step is vectorized across all series.
    """
    levels = _nan_quantiles(values, LEVEL_QUANTILES)
    row_idx = np.arange(len(values))
    # Per candidate level: the minimum cost of ending at that level, and the last segment's start.
    cost = np.zeros(levels.shape)
    last_start = np.zeros(levels.shape, int)
    starts = np.zeros(values.shape, int)
    for position, value in enumerate(values.T):
        changepoint_cost = cost.min(axis=1, keepdims=True) + penalty
        last_start[cost > changepoint_cost] = position
        loss = np.fmin((value[:, None] - levels) ** 2, MAX_DEVIATION**2)
        cost = np.minimum(cost, changepoint_cost) + loss
        starts[:, position] = last_start[row_idx, cost.argmin(axis=1)]

    start = lengths
    for position in reversed(range(values.shape[1])):
        start = starts[:, position] = np.where(
            position < start, starts[:, position], start
        )
    return starts
