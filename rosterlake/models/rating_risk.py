"""Logistic regression that predicts low quality ratings from staffing and outcome metrics."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, percentile_approx

from rosterlake.functions.text import sql_string
from rosterlake.storage import materialize

LOW_RATING = 2
NUMERIC_FEATURES = (
    "avg_hrs_per_res",
    "avg_occupancy_rate",
    "num_beds",
    "readmission_rate",
    "num_complaints",
    "rn_turnover",
)
# Right-skewed features are transformed to log(value + offset).
LOG_OFFSETS = {"avg_hrs_per_res": 0.05, "num_beds": 1.0, "num_complaints": 1.0}
# Minimum share of training rows for an ownership type to get its own one-hot feature. Rarer values
# are misspellings and fall into the baseline category.
MIN_OWNERSHIP_SHARE = 0.001
# Scale down the many sparse ownership features so they are regularised more than the others.
OWNERSHIP_SCALE = 0.5
# Ridge penalty strength as an equivalent number of providers, so its effect shrinks with more data.
PRIOR_WEIGHT = 10.0


def score_low_rating_risk(providers: DataFrame) -> DataFrame:
    """Return each provider's ``split``, ``low_rating`` label and predicted ``risk``.

    A quarter of the rated providers are held out as 'test' by ID hash. The 'test' and 'unrated'
    rows are scored but excluded from training, including the scaling statistics. If either class is
    missing from the training set, every provider gets the smoothed base rate of low ratings.
    """
    labelled_df = materialize(
        providers.selectExpr(
            "provider_id",
            """CASE WHEN qm_rating IS NULL THEN 'unrated'
                    WHEN md5(provider_id) < '4' THEN 'test' ELSE 'train' END AS split""",
            f"qm_rating <= {LOW_RATING} AS low_rating",
            *map(_log_transform_sql, NUMERIC_FEATURES),
            "upper(trim(coalesce(ownership_type, ''))) AS ownership",
        )
    )
    is_train = col("split") == "train"
    n_train, n_positive, *quantiles = (
        labelled_df.filter(is_train)
        .agg(
            count("*"),
            count_if("low_rating"),
            *(percentile_approx(name, [0.02, 0.5, 0.98]) for name in NUMERIC_FEATURES),
        )
        .first()
    )
    output_columns = ["provider_id", "split", "low_rating"]
    if n_positive in (0, n_train):
        return labelled_df.select(
            *output_columns, lit((n_positive + 1) / (n_train + 2)).alias("risk")
        )

    ownership_exprs = _one_hot_encode_ownership(labelled_df.filter(is_train), n_train)
    feature_exprs = [
        *map(_scale_feature_sql, NUMERIC_FEATURES, quantiles),
        *ownership_exprs,
    ]
    train_df = labelled_df.filter(is_train).select(
        array_to_vector(expr(f"array({', '.join(feature_exprs)})")).alias("features"),
        expr("double(low_rating) AS label"),
    )
    estimator = LogisticRegression(
        regParam=PRIOR_WEIGHT / n_train, standardization=False, tol=1e-5
    )
    model = estimator.fit(train_df)
    # Scoring in SQL keeps the model object out of the tasks. Spark 4.1 cannot serialize it once
    # anything in the session has used an Observation.
    terms = map(
        "{!r}D * {}".format, model.coefficients.toArray().tolist(), feature_exprs
    )
    log_odds = " + ".join([f"{model.intercept!r}D", *terms])
    return labelled_df.selectExpr(
        *output_columns, f"1 / (1 + exp(-({log_odds}))) AS risk"
    )


def _log_transform_sql(name: str) -> str:
    if name not in LOG_OFFSETS:
        return f"double({name}) AS {name}"
    return f"CASE WHEN {name} >= 0 THEN ln({name} + {LOG_OFFSETS[name]}) END AS {name}"


def _scale_feature_sql(name: str, quantiles: list[float] | None) -> str:
    """Build SQL to median-impute nulls, clip outliers (typos) and scale to about unit variance."""
    if not quantiles or not 0 < quantiles[-1] - quantiles[0] < math.inf:
        return "0D"
    low, median, high = (f"({value!r}D)" for value in quantiles)
    clipped = f"least(greatest(coalesce({name}, {median}), {low}), {high})"
    return f"(({clipped} - {median}) / ({high} - {low}) * 4)"


def _one_hot_encode_ownership(train_df: DataFrame, n_train: int) -> list[str]:
    counts_df = train_df.groupBy("ownership").count()
    categories = sorted(
        counts_df.filter(col("count") >= MIN_OWNERSHIP_SHARE * n_train).collect()
    )
    return [
        f"if(ownership = {sql_string(name)}, {OWNERSHIP_SCALE}D, 0)"
        for name, _ in categories
    ]
