"""Test the models against dense reference solutions, injected effects and held-out data."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count, expr, weekday

from rosterlake.crosscheck import build_reference_sql
from rosterlake.inputs import ExportTables
from rosterlake.models import queries
from rosterlake.models.forecast import forecast_rn_hours
from rosterlake.models.peer_groups import PROFILE_HOURS, PROFILE_ROLES, cluster_profiles
from rosterlake.models.rating_risk import NUMERIC_FEATURES, score_low_rating_risk
from rosterlake.models.regression import fit_least_squares
from rosterlake.models.shifts import detect_level_shifts
from rosterlake.models.trend import fit_adjusted_trend
from rosterlake.operators.reshape import create_local_dataframe
from rosterlake.sources.dates import Period
from rosterlake.storage import materialize
from tests.comparison import assert_matches_sql, assert_rows_equal, fetch_sql_rows

WORK_DATES = [date(2024, 4, 1) + timedelta(offset) for offset in range(91)]


@pytest.fixture(scope="module")
def sample_days(spark, sample_export):
    """Return provider days from the largest sample, which has enough rows for a holdout set."""
    return materialize(ExportTables(spark, sample_export("0.1")).provider_days())


@pytest.fixture(scope="module")
def sample_providers(spark, sample_export):
    return materialize(ExportTables(spark, sample_export("0.1")).provider_metrics())


def fit_dense_trend(points):
    """Fit the trend for connected (provider, date, value) points using the full design matrix."""
    providers, dates, values = map(np.array, zip(*points, strict=True))
    date_masks = dates[:, None] == np.unique(dates)
    design = np.hstack([date_masks, providers[:, None] == np.unique(providers)]).astype(
        float
    )
    date_effects, provider_effects = np.split(
        np.linalg.lstsq(design, values)[0], [date_masks.shape[1]]
    )
    return [
        (
            day,
            int(mask.sum()),
            float(values[mask].mean()),
            float(date_effect + provider_effects.mean()),
        )
        for day, mask, date_effect in zip(
            np.unique(dates), date_masks.T, date_effects, strict=True
        )
    ]


def test_trend_matches_least_squares_solution(spark, mixed_export):
    rows = fetch_sql_rows(build_reference_sql("daily_provider_metrics"), mixed_export)
    points = [(row["provider_id"], row["date"], row["hrs_per_res"]) for row in rows]
    expected = fit_dense_trend(point for point in points if point[2] is not None)
    assert_rows_equal(queries.adjusted_daily_trend(spark, mixed_export), expected)


def test_trend_centers_each_connected_component_independently(spark):
    chain = [
        (f"p{n}", WORK_DATES[n + step], float(n * n + step))
        for n in range(30)
        for step in (0, 1)
    ]
    pair = [
        ("x", WORK_DATES[50], 1.0),
        ("y", WORK_DATES[50], 5.0),
        ("y", WORK_DATES[51], -2.0),
    ]
    single = [("z", WORK_DATES[90], 0.0)]
    schema = "provider_id string, date date, hrs_per_res double"
    df = create_local_dataframe(
        spark, [*chain, *pair, *single, ("x", WORK_DATES[0], None)], schema
    )
    assert_rows_equal(
        fit_adjusted_trend(df),
        fit_dense_trend(chain) + fit_dense_trend(pair) + fit_dense_trend(single),
    )
    assert fit_adjusted_trend(df.limit(0)).isEmpty()


def test_regression_matches_dense_fit(spark, sample_export):
    columns = [*queries.READMISSION_PREDICTORS, "readmission_rate"]
    providers = fetch_sql_rows(
        build_reference_sql("agg_provider_metrics"), sample_export("0.01")
    )
    matrix = np.array([[1, *map(row.get, columns)] for row in providers], float)
    matrix = matrix[~np.isnan(matrix).any(axis=1)]
    x, y = matrix[:, :-1], matrix[:, -1]
    coefficients, [rss], *_ = np.linalg.lstsq(x, y)
    std_errors = np.sqrt(np.linalg.inv(x.T @ x).diagonal() * rss / (len(y) - 5))
    fit_stats = (len(y), float(1 - rss / (len(y) * y.var())))
    terms = zip(
        ["intercept", *columns[:-1]],
        coefficients.tolist(),
        std_errors.tolist(),
        strict=True,
    )
    actual_df = queries.readmission_regression(spark, sample_export("0.01"))
    assert_rows_equal(actual_df, [(*term, *fit_stats) for term in terms])


@pytest.mark.parametrize(
    "size, b, y",
    [
        (0, "id * id", "id"),
        (3, "id * id", "id"),
        (9, "id / 7 + 1", "id * id"),
        (9, "id * id", "4"),
    ],
    ids=["no rows", "too few rows", "dependent predictors", "constant response"],
)
def test_regression_returns_nulls_for_degenerate_input(spark, size, b, y):
    df = spark.range(size).selectExpr("id AS a", f"{b} AS b", f"{y} AS y")
    expected = [(term, None, None, size, None) for term in ("intercept", "a", "b")]
    assert_rows_equal(fit_least_squares(df, "y", ["a", "b"]), expected)


def assert_valid_clusters(rows):
    rows = sorted(rows, key=lambda row: (row.rn, row.provider_id))
    points = np.array([[row[role] for role in PROFILE_ROLES] for row in rows])
    scaled = (points - points.mean(0)) / np.where(
        np.ptp(points, axis=0) > 0, points.std(0), np.inf
    )

    def compute_distances(labels):
        """Return each point's squared distance to its assigned centroid and to the nearest centroid."""
        unique_labels, label_indices = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [scaled[labels == label].mean(axis=0) for label in unique_labels]
        )
        squared_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
        return squared_distances[
            np.arange(len(rows)), label_indices
        ], squared_distances.min(axis=1)

    clusters = np.array([row.cluster for row in rows])
    assigned_distances, nearest_distances = compute_distances(clusters)
    assert set(clusters) <= {1, 2, 3, 4, 5}
    assert len(set(clusters)) >= min(5, len(np.unique(points, axis=0)))
    assert (assigned_distances <= nearest_distances + 1e-9).mean() >= 0.98
    assert (
        assigned_distances.sum()
        <= compute_distances(5 * np.arange(len(rows)) // len(rows))[0].sum() + 1e-9
    )


def test_peer_groups_are_valid_on_sample_data(spark, sample_export):
    actual_df = queries.staffing_profile_clusters(spark, sample_export("0.01"))
    assert_valid_clusters(actual_df.collect())
    ratio_exprs = map(
        "sum({}) / sum(num_patients) AS {}".format, PROFILE_HOURS, PROFILE_ROLES
    )
    profiles_sql = f"""-- uses: clean_staffing_levels, clean_providers
        SELECT provider_id, {", ".join(ratio_exprs)}
        FROM clean_staffing_levels SEMI JOIN clean_providers USING (provider_id)
        WHERE num_patients > 0 AND work_date IS NOT NULL AND {"+".join(PROFILE_HOURS)} IS NOT NULL
        GROUP BY provider_id"""
    reference_sql = build_reference_sql("profiles", {"profiles": profiles_sql})
    assert_matches_sql(actual_df.drop("cluster"), reference_sql, sample_export("0.01"))


@pytest.mark.parametrize(
    "mixes",
    [
        [(1.0, 1.0)] * 200 + [(1.0, float(outlier)) for outlier in (2, 3, 50, 1000)],
        [(0.1, 0.1)] * 9,
        [(1.0, 2.0), (1.0, 3.0)],
        [(0.1 * (n % 3), 0.7) for n in range(31)],
    ],
    ids=["one common profile", "all alike", "two providers", "three profiles"],
)
def test_peer_groups_handle_degenerate_profiles(spark, mixes):
    schema = "provider_id string, " + ", ".join(
        f"{role} double" for role in PROFILE_ROLES
    )
    rows = [(f"p{index}", *mix, 2.0, 0.0, 0.1) for index, mix in enumerate(mixes)]
    clustered_rows = cluster_profiles(
        create_local_dataframe(spark, rows, schema)
    ).collect()
    assert len(clustered_rows) == len(rows)
    assert_valid_clusters(clustered_rows)


def test_clustering_raises_when_not_converged(spark):
    role_exprs = (
        f"double(hash(id, {n})) AS {role}" for n, role in enumerate(PROFILE_ROLES)
    )
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_profiles(
            spark.range(200).selectExpr("id AS provider_id", *role_exprs), max_steps=1
        )


def test_risk_model_fits_separate_effect_per_ownership_type(spark):
    providers_df = spark.range(4000).selectExpr(
        "string(id) AS provider_id",
        "'Type ' || id % 40 AS ownership_type",
        "if(id % 2 = 0, 1, 5) AS qm_rating",
        *(f"1D AS {feature}" for feature in NUMERIC_FEATURES),
    )
    assert (
        score_low_rating_risk(providers_df)
        .filter("low_rating != (risk > 0.5)")
        .isEmpty()
    )


def compute_roc_auc(labels, scores):
    labels = np.array(labels)
    scores = np.nan_to_num(np.array(scores, float), nan=-1e9)
    return (1 + np.sign(scores[labels][:, None] - scores[~labels]).mean()) / 2


def test_risk_model_outperforms_turnover_baseline_on_holdout(sample_providers):
    scored_rows = (
        score_low_rating_risk(sample_providers)
        .join(sample_providers, "provider_id")
        .collect()
    )
    assert len(scored_rows) == sample_providers.count()
    assert all(0 <= row.risk <= 1 for row in scored_rows)
    holdout_rows = [row for row in scored_rows if row.split == "test"]
    labeled_scores = (
        (row.low_rating, row.risk, row.rn_turnover) for row in holdout_rows
    )
    labels, risks, turnover = zip(*labeled_scores, strict=True)
    assert compute_roc_auc(labels, risks) > compute_roc_auc(labels, turnover) > 0.5


def test_holdout_ratings_do_not_leak_into_risk_scores(sample_providers):
    flipped_rating = expr(
        "if(md5(provider_id) RLIKE '^[0-3]', 6 - qm_rating, qm_rating)"
    )
    flipped_df = sample_providers.withColumn("qm_rating", flipped_rating)
    original_scores_df, flipped_scores_df = (
        score_low_rating_risk(df) for df in (sample_providers, flipped_df)
    )
    assert_rows_equal(
        original_scores_df.drop("low_rating"), flipped_scores_df.drop("low_rating")
    )


@pytest.mark.parametrize("rating", ["qm_rating", "5", "int(NULL)"])
def test_edge_case_providers_are_scored_in_session_with_observation(
    spark, odd_export, rating
):
    spark.range(1).observe(Observation(), count("*")).collect()
    providers_df = (
        ExportTables(spark, odd_export)
        .provider_metrics()
        .withColumn("qm_rating", expr(rating))
    )
    scored_rows = score_low_rating_risk(providers_df).collect()
    assert scored_rows
    assert all(0 < row.risk < 1 for row in scored_rows)
    assert all(
        (row.split == "unrated") == (row.low_rating is None) for row in scored_rows
    )


def test_forecast_outperforms_mean_baseline_on_holdout(sample_days):
    forecast_df = forecast_rn_hours(
        sample_days, Period(date(2024, 6, 17), date(2024, 6, 30))
    )
    metrics = forecast_df.selectExpr(
        "avg(abs(forecast_hours - actual_hours)) AS model",
        "avg(abs(baseline_hours - actual_hours)) AS baseline",
        "count_if(forecast_hours >= 0) = count(*) AS complete",
    ).first()
    assert metrics.complete
    assert metrics.model <= 0.9 * metrics.baseline


def test_forecast_preserves_weekly_seasonality_without_lookahead(spark):
    horizon = Period(WORK_DATES[32], WORK_DATES[33])
    points = [
        ("steady", day, 30.0 if day.weekday() < 5 else 10.0) for day in WORK_DATES[:31]
    ]
    points += [("steady", WORK_DATES[31], 300.0), ("steady", horizon.start, 999.0)]
    points += [
        ("negative", WORK_DATES[0], -4.0),
        ("blank", WORK_DATES[0], None),
        ("new", horizon.end, 1.0),
    ]
    daily_df = create_local_dataframe(
        spark, points, "provider_id string, date date, rn_hrs double"
    )
    actual_df = forecast_rn_hours(
        daily_df.withColumn("is_weekday", weekday("date") < 5), horizon
    )
    assert_rows_equal(
        actual_df,
        [
            ("steady", horizon.start, 1070 / 32, 999.0, 30.0),
            ("steady", horizon.end, 1070 / 32, None, 10.0),
            ("negative", horizon.start, -4.0, None, 0.0),
            ("negative", horizon.end, -4.0, None, 0.0),
        ],
    )


def test_detects_level_shifts_despite_seasonality_gaps_and_outliers(spark):
    rng = np.random.default_rng(8)
    factors = {"up": 1.8, "down": 0.5, "steady": 1.0}
    change_points = {
        f"{direction} {n}": int(rng.integers(25, 65))
        for direction in factors
        for n in range(40)
    }
    rows = [
        (None, WORK_DATES[0], 1.0),
        ("x", None, 1.0),
        ("x", WORK_DATES[0], None),
        ("x", WORK_DATES[1], -1.0),
    ]
    for provider_id, start in change_points.items():
        for offset, day in enumerate(WORK_DATES):
            level = 40 * (factors[provider_id.split()[0]] if offset >= start else 1)
            seasonality = 0.6 if day.weekday() > 4 else 1
            outlier_factor = 10 if rng.random() < 0.02 else 1
            if rng.random() > 0.1:
                rows.append(
                    (
                        provider_id,
                        day,
                        level * seasonality * outlier_factor * rng.normal(1, 0.08),
                    )
                )
    schema = "provider_id string, work_date date, hrs_registered_nurses double"
    shifts = detect_level_shifts(create_local_dataframe(spark, rows, schema)).collect()
    true_positives = [
        shift
        for shift in shifts
        if shift.provider_id.startswith(shift.direction)
        and abs(WORK_DATES.index(shift.shift_date) - change_points[shift.provider_id])
        <= 3
    ]
    assert len(true_positives) >= 76
    assert len(shifts) - len(true_positives) <= 4


def test_detects_level_shifts_despite_three_strong_weekly_peaks(spark):
    rng = np.random.default_rng(9)
    change_points = {f"down {n}": int(rng.integers(25, 65)) for n in range(40)}
    rows = []
    for provider_id, start in (
        change_points | {f"steady {n}": len(WORK_DATES) for n in range(40)}
    ).items():
        for offset, day in enumerate(WORK_DATES):
            level = 28 if offset >= start else 40
            seasonality = 1.4 if day.weekday() in (0, 2, 4) else 0.8
            if rng.random() > 0.05:
                rows.append(
                    (provider_id, day, level * seasonality * rng.normal(1, 0.08))
                )
    rows += [("once", WORK_DATES[5], 8.0), ("steady 0", date(1024, 4, 1), 40.0)]
    schema = "provider_id string, work_date date, hrs_registered_nurses double"
    shifts = detect_level_shifts(create_local_dataframe(spark, rows, schema)).collect()
    assert {shift.provider_id for shift in shifts} <= change_points.keys()
    assert (
        sum(
            abs(WORK_DATES.index(s.shift_date) - change_points[s.provider_id]) <= 3
            for s in shifts
        )
        >= 36
    )


def test_detects_only_sustained_level_shifts(spark):
    hours_by_provider = {
        "up and back": [8] * 30 + [16] * 20 + [8] * 41,
        "loses its nurse": [8] * 40 + [0] * 51,
        "on leave": [8] * 40 + [0] * 12 + [8] * 39,
        "too recent": [8] * 80 + [16] * 11,
        "slight": [40] * 45 + [43] * 46,
    }
    rows = (
        (provider_id, day, float(hours))
        for provider_id, daily_hours in hours_by_provider.items()
        for day, hours in zip(WORK_DATES, daily_hours, strict=True)
    )
    schema = "provider_id string, work_date date, hrs_registered_nurses double"
    assert_rows_equal(
        detect_level_shifts(create_local_dataframe(spark, rows, schema)).drop("score"),
        [
            ("up and back", WORK_DATES[30], 8.0, 16.0, 1.0, "up", 20),
            ("up and back", WORK_DATES[50], 16.0, 8.0, -0.5, "down", 41),
            ("loses its nurse", WORK_DATES[40], 8.0, 0.0, -1.0, "down", 51),
        ],
    )
