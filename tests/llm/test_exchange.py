"""Tests for vector sums and top-k selection across partitions."""

from __future__ import annotations

import numpy as np
from pyspark.sql.functions import col

from rosterlake.llm import exchange
from rosterlake.llm.exchange import (
    VECTOR_SCHEMA,
    take_lowest_ranked,
    sum_vectors,
    vector_to_rows,
)
from tests.comparison import assert_rows_equal


def test_sums_vectors_with_tree_aggregation(spark, monkeypatch):
    def generate_vectors(batches):
        for batch in batches:
            yield from (
                vector_to_rows(n * np.arange(5000)) for n in batch["id"].to_pylist()
            )

    monkeypatch.setattr(exchange, "FAN_IN", 2)
    total = sum_vectors(
        spark.range(0, 10, 1, 5).mapInArrow(generate_vectors, VECTOR_SCHEMA), 5000
    )
    assert (total == 45 * np.arange(5000)).all()


def test_take_lowest_ranked_matches_full_sort(spark):
    df = spark.range(3000).selectExpr("id", "2000 DIV (id + 1) AS n")
    for rank, n in [(-col("n"), 100), (col("n"), 1001), (col("id"), 5000)]:
        assert_rows_equal(
            take_lowest_ranked(df, n, rank, "id"), df.orderBy(rank, "id").limit(n)
        )
