"""Test the generic operators against brute-force results on inputs with nulls, ties and one hot key."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from rosterlake.operators.boxes import box_stats, daily_box_stats
from rosterlake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    join_null_safe,
    lookup_join,
)
from rosterlake.operators.ranking import (
    ntile_bucket,
    number_rows,
    rank_with_ties,
    top_n,
)
from rosterlake.operators.reshape import create_local_dataframe
from rosterlake.operators.timeseries import as_of_join, collect_distinct_dates
from rosterlake.operators.versions import latest_per_key
from tests.comparison import assert_rows_equal, physical_plan

GROUP_KEYS = ["hot", "hot", "hot", "a", "A", "", None]


@pytest.fixture
def points():
    """Return (group, value, id) rows with many tied values and a few outliers."""
    rng = random.Random(2)
    values = [1.3] * 12 + [0.25 * step for step in range(8)] + [-9.0, 40.0]
    rows = [
        (rng.choice(GROUP_KEYS), rng.choice(values), row_id) for row_id in range(400)
    ]
    return [*rows, ("single", 2.0, 400), ("pair", 1.0, 401), ("pair", 3.0, 402)]


def create_points_df(spark, points):
    return create_local_dataframe(
        spark, points, "g string, value double, id int"
    ).repartition(5)


def test_latest_per_key_keeps_entire_row_and_breaks_ties_by_value(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(GROUP_KEYS),
            rng.choice([None, "a", "B"]),
            rng.choice([None, -1, 2]),
            version,
        )
        for version in rng.choices(range(3), k=60)
    ]
    expected = []
    for key in set(GROUP_KEYS):
        versions = [row for row in rows if row[0] == key]
        latest = max(
            versions, key=lambda row: (row[3], *((v is not None, v) for v in row[1:3]))
        )
        expected.append((*latest, len(versions)))
    df = create_local_dataframe(
        spark, rows, "k string, text string, number int, version int"
    )
    actual_df = latest_per_key(
        df.repartition(4), ["k"], ["version"], totals={"n": "count(*)"}
    )
    assert_rows_equal(actual_df, expected)


def test_row_numbers_ranks_and_ntiles_match_brute_force(spark, any_size, points):
    expected = []
    for group in {row[0] for row in points}:
        group_rows = sorted(row[1:] for row in points if row[0] == group)
        values, size = [value for value, _ in group_rows], len(group_rows)
        expected += [
            (
                group,
                value,
                row_id,
                index + 1,
                size,
                values.index(value) + 1,
                1 + 5 * index // size,
            )
            for index, (value, row_id) in enumerate(group_rows)
        ]
    numbered_df = number_rows(create_points_df(spark, points), ["value", "id"], ["g"])
    assert_rows_equal(
        rank_with_ties(numbered_df, ["g", "value"]).select("*", ntile_bucket(5)),
        expected,
    )


def test_box_stats_use_hazen_quantiles(spark, any_size, points):
    expected = []
    for group in {row[0] for row in points}:
        values = [row[1] for row in points if row[0] == group]
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75], method="hazen").tolist()
        inliers = [
            v for v in values if q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)
        ]
        stats = (min(values), q1, median, q3, max(values), min(inliers), max(inliers))
        expected.append((group, len(values), *stats, len(values) - len(inliers)))
    df = create_points_df(
        spark, [*points, ("hot", None, 500), ("no values", None, 501)]
    )
    assert_rows_equal(box_stats(df, ["g"], "value", "id"), expected)
    assert_rows_equal(daily_box_stats(df, ["g"], "value"), expected)


@pytest.mark.parametrize(
    "largest, omit_zero, ids",
    [(True, True, [5, 3]), (False, True, [2, 3]), (False, False, [2, 1])],
)
def test_top_n_skips_nulls_and_breaks_ties_by_id(spark, largest, omit_zero, ids):
    values = [None, 0.0, -1.0, 2.0, 2.0, 9.0]
    df = create_local_dataframe(spark, enumerate(values), "id int, value double")
    actual_df = top_n(df, "value", "id", 2, largest, omit_zero).select("position", "id")
    assert_rows_equal(actual_df, enumerate(ids, start=1))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_null_keys(spark, any_size, points, how):
    labels = {"hot": 1, None: 2, "": 3, "unused": 4}
    lookup_df = create_local_dataframe(spark, labels.items(), "g string, label int")
    expected = [
        (*row, labels.get(row[0]))
        for row in points
        if how == "left" or row[0] in labels
    ]
    assert_rows_equal(
        lookup_join(create_points_df(spark, points), lookup_df, ["g"], how), expected
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(4000).selectExpr("'hot' AS g", "id")
    joined_df = lookup_join(
        skewed_df,
        create_local_dataframe(spark, [("hot", 1)], "g string, label int"),
        ["g"],
    )
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 1000


@pytest.mark.parametrize("width, broadcast", [(1, True), (5000, False)])
def test_broadcast_if_small_uses_measured_size(spark, configure, width, broadcast):
    configure(BROADCAST_LIMIT_SETTING, "20000")
    right_df = spark.range(100).selectExpr("id", f"repeat(string(id), {width}) AS text")
    plan = physical_plan(
        join_null_safe(spark.range(9), broadcast_if_small(right_df), ["id"], "left")
    )
    assert ("BroadcastHashJoin" in plan) is broadcast


def test_as_of_join_uses_latest_snapshot_including_nulls(spark):
    days = [date(2024, 4, day) for day in range(1, 6)]
    events_df = create_local_dataframe(
        spark, [*(("a", d) for d in days), ("b", days[4])], "k string, day date"
    )
    snapshots_df = create_local_dataframe(
        spark,
        [("a", days[1], 10), ("a", days[3], None)],
        "k string, taken date, beds int",
    )
    assert_rows_equal(
        as_of_join(events_df, snapshots_df, ["k"], "day", "taken"),
        [
            ("a", days[0], None, None),
            ("a", days[1], days[1], 10),
            ("a", days[2], days[1], 10),
            ("a", days[3], days[3], None),
            ("a", days[4], days[3], None),
            ("b", days[4], None, None),
        ],
    )


def test_collects_distinct_dates_per_column(spark):
    first, second = date(2024, 4, 1), date(2024, 4, 2)
    df = create_local_dataframe(
        spark, [(first, None), (first, second)], "a date, b date"
    )
    assert collect_distinct_dates(df, "a", "b") == [{first}, {second, None}]
    assert collect_distinct_dates(df.limit(0), "a") == [set()]
