"""K-means clustering of providers into peer groups with a similar mix of nursing roles."""

from __future__ import annotations

import itertools
import json
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit

from rosterlake.datasets import ROLE_HOURS_COLUMNS
from rosterlake.functions.arithmetic import safe_divide
from rosterlake.operators.ranking import ntile_bucket, number_rows
from rosterlake.storage import materialize

PROFILE_ROLES = ("rn", "lpn", "cna", "natrn", "medaide")
PROFILE_HOURS = tuple(ROLE_HOURS_COLUMNS[role][0] for role in PROFILE_ROLES)


class _ClusteringStats(NamedTuple):
    """Summary statistics for one assignment of providers to clusters."""

    sizes: np.ndarray
    centres: np.ndarray
    moved: int
    farthest: np.ndarray | None


def build_role_profiles(staffing: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute hours per resident by role for each registered provider, using complete days only."""
    return (
        staffing.filter("num_patients > 0")
        .dropna(subset=["work_date", *PROFILE_HOURS])
        .groupBy("provider_id")
        .agg(
            *(
                safe_divide(F.sum(hours_col), F.sum("num_patients")).alias(role)
                for role, hours_col in zip(PROFILE_ROLES, PROFILE_HOURS, strict=True)
            )
        )
        .join(providers.select("provider_id"), "provider_id")
    )


def cluster_profiles(
    profiles: DataFrame,
    n_clusters: int = 5,
    tolerance: float = 0.015,
    max_steps: int = 300,
) -> DataFrame:
    """Assign each profile a 1-based ``cluster`` using k-means on standardised role features.

    Lloyd's algorithm is initialised with equal-sized buckets ordered by RN hours, so the result is
    deterministic and never worse than that bucketing. MLlib's k-means has no custom initialisation.
    It converges when no cluster is empty and at most a ``tolerance`` fraction of providers would be
    reassigned, and raises if that takes more than ``max_steps`` iterations. Each iteration is a
    single scan that returns one row per cluster.
    """
    ranked_df = number_rows(profiles, ["rn", "provider_id"])
    points_df = materialize(
        ranked_df.select(
            *profiles.columns,
            _standardise_features(ranked_df).alias("point"),
            ntile_bucket(n_clusters).alias("start"),
        )
    )
    assignment = expr("struct(0D AS distance, start AS cluster)")
    stats = _summarise_clusters(points_df, assignment, assignment, n_clusters)
    for iteration in itertools.count() if stats.sizes.any() else ():
        if iteration == max_steps:
            raise RuntimeError(
                f"the peer groups have not settled after {max_steps} steps"
            )
        centroids = stats.centres.copy()
        # Reseed an empty cluster with the point farthest from its assigned centroid.
        if stats.farthest is not None and not stats.sizes.all():
            centroids[stats.sizes.argmin()] = stats.farthest
        next_assignment = _nearest_centroid(centroids)
        next_stats = _summarise_clusters(
            points_df, next_assignment, assignment, n_clusters
        )
        nothing_to_split = next_stats.farthest is None and next_stats.moved == 0
        converged = next_stats.moved <= tolerance * stats.sizes.sum()
        if converged and (stats.sizes.all() or nothing_to_split):
            break
        assignment, stats = next_assignment, next_stats
    return points_df.select(*profiles.columns, assignment["cluster"].alias("cluster"))


def _standardise_features(profiles: DataFrame) -> Column:
    """Return the role features as an array of z-scores, using 0 if one is constant or overflows."""
    moments = profiles.selectExpr(
        *(
            f"struct(avg({r}), if(min({r}) < max({r}), stddev_pop({r}), 0))"
            for r in PROFILE_ROLES
        )
    ).first()
    return array(
        *(
            (col(role) - mean) / stddev if stddev and np.isfinite(stddev) else lit(0.0)
            for role, (mean, stddev) in zip(PROFILE_ROLES, moments, strict=True)
        )
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster``."""
    distance_sql = "aggregate(zip_with(point, centre, (a, b) -> a - b), 0D, (sum, d) -> sum + d * d)"
    return expr(
        f"""array_min(transform(
        from_json('{json.dumps(centroids.tolist())}', 'array<array<double>>'),
        (centre, index) -> struct({distance_sql} AS distance, index + 1 AS cluster)))"""
    )


def _summarise_clusters(
    points_df: DataFrame, assignment: Column, prev_assignment: Column, n_clusters: int
) -> _ClusteringStats:
    """Compute cluster sizes, centroids, the number of reassigned points and the farthest point.

    An empty cluster has a NaN centroid, and Spark sorts NaN after every other distance.
    """
    assigned_df = points_df.select(
        "point", assignment.alias("now"), prev_assignment["cluster"].alias("previous")
    ).select("point", "now.*", "previous")
    centroid_sql = ", ".join(f"avg(point[{i}])" for i in range(len(PROFILE_ROLES)))
    cluster_rows = (
        assigned_df.groupBy("cluster")
        .agg(
            count("*").alias("size"),
            expr(f"array({centroid_sql}) AS centre"),
            expr("count_if(cluster != previous) AS moved"),
            expr(
                "if(min(point) < max(point), max(struct(distance, point)), NULL) AS worst"
            ),
        )
        .collect()
    )
    sizes = np.zeros(n_clusters, int)
    centroids = np.full((n_clusters, len(PROFILE_ROLES)), np.nan)
    for row in cluster_rows:
        sizes[row.cluster - 1], centroids[row.cluster - 1] = row.size, row.centre
    farthest_row = max((row.worst for row in cluster_rows if row.worst), default=None)
    farthest_point = np.array(farthest_row.point) if farthest_row else None
    return _ClusteringStats(
        sizes, centroids, sum(row.moved for row in cluster_rows), farthest_point
    )
