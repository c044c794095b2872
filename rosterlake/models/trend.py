"""Daily staffing trend, adjusted for changes in the set of reporting providers.

The fixed-effects model ``hrs_per_res = level[date] + effect[provider]`` is fitted by least squares.
Given the levels, a provider's effect is its mean residual. Substituting this leaves one equation
per date, with an additive term per provider. A single distributed pass therefore gives the exact
solution, and the size of the linear system depends only on the number of dates.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, datediff, lit, struct

from rosterlake.operators.reshape import create_local_dataframe
from rosterlake.session import register_module_by_value
from rosterlake.sources.dates import DEFAULT_PERIOD, Period

register_module_by_value(__name__)

SCHEMA = (
    "date date, providers bigint, raw_hrs_per_res double, adjusted_hrs_per_res double"
)
# Number of per-date sum columns appended to the square matrix; see _compute_provider_terms.
N_DATE_SUMS = 4


def fit_adjusted_trend(
    provider_days_df: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the reporting provider count, unadjusted mean and fitted level per date in ``period``.

    Levels are normalized so that effects average zero among providers connected by shared dates.
    """
    sums = _sum_provider_terms(provider_days_df, period)
    overlap = sums[:, : period.days]
    provider_counts, value_sums, mean_sums, weighted_sums = sums[:, period.days :].T

    levels = np.zeros(period.days)
    for dates in _find_date_components(overlap):
        block = overlap[np.ix_(dates, dates)]
        # The last equation constrains this component's provider effects to sum to zero.
        equations = np.vstack(
            [np.diag(provider_counts[dates]) - block, block.diagonal()]
        )
        targets = np.append((value_sums - mean_sums)[dates], weighted_sums[dates].sum())
        levels[dates] = np.linalg.lstsq(equations, targets)[0]

    rows = (
        (
            period.start + timedelta(day),
            int(count),
            value_sums[day] / count,
            levels[day],
        )
        for day, count in enumerate(provider_counts)
        if count
    )
    return create_local_dataframe(provider_days_df.sparkSession, rows, SCHEMA)


def _sum_provider_terms(provider_days_df: DataFrame, period: Period) -> np.ndarray:
    """Sum ``_compute_provider_terms`` over all providers, first per partition, then globally."""
    n_days = period.days
    series_df = (
        provider_days_df.filter("hrs_per_res IS NOT NULL")
        .withColumn("day", datediff("date", lit(period.start)))
        .filter(col("day").between(0, n_days - 1))
        .groupBy("provider_id")
        .agg(collect_list(struct("day", "hrs_per_res")).alias("series"))
        .select("series")
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = np.zeros((n_days, n_days + N_DATE_SUMS))
        for batch in batches:
            terms += _compute_provider_terms(batch["series"], n_days)
        indices = np.flatnonzero(terms)
        yield pa.record_batch({"cell": indices, "term": terms.flat[indices]})

    cells_df = (
        series_df.mapInArrow(sum_partition, "cell bigint, term double")
        .groupBy("cell")
        .sum("term")
    )
    sums = np.zeros((n_days, n_days + N_DATE_SUMS))
    flat_indices, values = cells_df.toArrow().columns
    sums.flat[flat_indices.to_numpy()] = values.to_numpy()
    return sums


def _compute_provider_terms(series: pa.ListArray, n_days: int) -> np.ndarray:
    """Compute one row of normal-equation terms per date, summed over its reporting providers.

    The first ``n_days`` columns form the overlap matrix: each provider adds a weight of
    1 / (its number of reported days) for every pair of dates it reported on. The remaining columns
    hold the provider count and the sums of values, provider means and weighted values.
    """
    points = series.flatten()
    provider_idx = np.repeat(np.arange(len(series)), series.value_lengths())
    indices = (provider_idx, points.field("day").to_numpy())
    reported, values = np.zeros((2, len(series), n_days))
    reported[indices], values[indices] = 1, points.field("hrs_per_res").to_numpy()
    weights = reported / reported.sum(axis=1, keepdims=True)
    return np.column_stack(
        [
            weights.T @ reported,
            reported.sum(axis=0),
            values.sum(axis=0),
            weights.T @ values.sum(axis=1),
            (weights * values).sum(axis=0),
        ]
    )


def _find_date_components(overlap: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the connected components of dates linked by shared providers."""
    unvisited = overlap.any(axis=0)
    while unvisited.any():
        component = overlap[unvisited.argmax()] > 0
        while (expanded := overlap[component].any(axis=0)).sum() > component.sum():
            component = expanded
        yield np.flatnonzero(component)
        unvisited &= ~component
