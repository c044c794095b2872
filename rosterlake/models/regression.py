"""Ordinary least squares with standard errors, computed from a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from rosterlake.operators.reshape import create_local_dataframe

SCHEMA = "term string, coefficient double, std_error double, n bigint, r_squared double"
# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
COLLINEARITY_THRESHOLD = 1e-12


def fit_least_squares(
    df: DataFrame, response: str, predictors: Sequence[str]
) -> DataFrame:
    """Regress ``response`` on ``predictors`` and an intercept, dropping rows with missing values.

    Spark computes the means and covariances with updates that are numerically stable for large
    values; only that small matrix is solved on the driver. The estimates are null if there are too
    few rows, the predictors are collinear or the response is constant.
    """
    columns = [*predictors, response]
    upper_indices = np.triu_indices(len(columns))
    covariance_exprs = (
        f"covar_pop({columns[i]}, {columns[j]})"
        for i, j in zip(*upper_indices, strict=True)
    )
    moments = (
        df.select(*columns)
        .dropna()
        .selectExpr(
            "count(*) AS n",
            " AND ".join(f"min({name}) < max({name})" for name in columns)
            + " AS all_vary",
            f"array({', '.join(f'avg({name})' for name in columns)}) AS means",
            f"array({', '.join(covariance_exprs)}) AS covariances",
        )
        .first()
    )
    terms = ["intercept", *predictors]
    fit = None
    if moments.n > len(terms) and moments.all_vary:
        covariance = np.zeros((len(columns), len(columns)))
        covariance[upper_indices] = covariance.T[upper_indices] = moments.covariances
        fit = _solve(moments.n, np.array(moments.means), covariance)
    coefficients, std_errors, r_squared = fit or (
        [None] * len(terms),
        [None] * len(terms),
        None,
    )
    estimates = zip(terms, coefficients, std_errors, strict=True)
    result_rows = [(*estimate, moments.n, r_squared) for estimate in estimates]
    return create_local_dataframe(df.sparkSession, result_rows, SCHEMA)


def _solve(
    n: int, means: np.ndarray, covariance: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float] | None:
    """Return coefficients, standard errors and R squared. The response is the last variable."""
    stddev = np.sqrt(covariance.diagonal()[:-1])
    scale = np.outer(stddev, stddev)
    if not (np.isfinite(covariance).all() and scale.all()):
        return None
    correlation = covariance[:-1, :-1] / scale
    if np.linalg.eigvalsh(correlation)[0] < COLLINEARITY_THRESHOLD:
        return None

    inv_covariance = np.linalg.inv(correlation) / scale
    x_means = means[:-1]
    slopes = inv_covariance @ covariance[:-1, -1]
    residual_variance = max(covariance[-1, -1] - slopes @ covariance[:-1, -1], 0.0)
    variance_factors = np.append(
        1 + x_means @ inv_covariance @ x_means, inv_covariance.diagonal()
    )
    std_errors = np.sqrt(variance_factors * residual_variance / (n - len(means)))
    coefficients = np.append(means[-1] - slopes @ x_means, slopes)
    return coefficients, std_errors, 1 - residual_variance / covariance[-1, -1]
