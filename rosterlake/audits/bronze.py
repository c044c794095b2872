"""Profile the bronze history and audit the effects of type conversion and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    max_by,
    row_number,
    when,
    xxhash64,
)

from rosterlake.datasets import VERSION_COLUMNS, Dataset
from rosterlake.functions.arithmetic import zero_if_null
from rosterlake.functions.conversions import TEXT
from rosterlake.functions.text import sql_name
from rosterlake.operators.casting import convert_columns
from rosterlake.operators.reshape import create_local_dataframe
from rosterlake.plans.silver import typed

# HyperLogLog sketches with 2^14 buckets take 16 KB and have a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def conversion_losses(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Count null, unparseable and converted values for each typed column.

    Also reports the most frequent unparseable value. Valid values are counted within each task,
    so only distinct unparseable strings are shuffled.
    """
    fields = [field for field in dataset.fields if field.conversion is not TEXT]
    raw_names = [field.raw_name for field in fields]
    value_fields = [field._replace(name=f"{field.raw_name}_value") for field in fields]
    stack_args = ", ".join(
        f"{index}, {name}, {name}_value IS NOT NULL"
        for index, name in enumerate(raw_names)
    )
    totals = (
        convert_columns(raw, value_fields, *raw_names)
        .selectExpr(f"stack({len(fields)}, {stack_args}) AS (place, text, converted)")
        .groupBy("place", "converted", expr("if(converted, NULL, text) AS failed"))
        .count()
        .groupBy("place")
        .agg(
            expr(
                "sum(count) FILTER (WHERE NOT converted AND failed IS NULL) AS null_count"
            ),
            expr("sum(count) FILTER (WHERE failed IS NOT NULL) AS failed_count"),
            expr("sum(count) FILTER (WHERE converted) AS converted_count"),
            expr(
                "min(nvl2(failed, struct(-count, failed), NULL)).failed AS top_failed_text"
            ),
        )
    )
    column_metadata = create_local_dataframe(
        raw.sparkSession,
        (
            (index, field.raw_name, field.conversion.sql_type)
            for index, field in enumerate(fields)
        ),
        "place int, column_name string, target_type string",
    )
    return column_metadata.join(totals, "place", "left").drop("place").fillna(0)


def dropped_versions(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Count rows by deduplication outcome for each ingest date.

    ``winners`` are the retained rows, and ``repeats`` are extra copies of an identical typed row.
    ``conflicts`` are dropped by a value-based tie-break within the same load. ``superseded`` rows
    are replaced by a later load.
    """
    typed_df = typed(raw, dataset)
    versions = (
        typed_df.groupBy(*typed_df.columns)
        .count()
        .groupBy(*dataset.key, *VERSION_COLUMNS)
        .agg(F.sum("count").alias("rows"), count("*").alias("variants"))
    )
    # One row per key and ingest date keeps window partitions small, however often a key was loaded.
    ingest_counts = versions.groupBy(*dataset.key, "ingest_date").agg(
        F.sum("rows").alias("rows"),
        F.sum("variants").alias("variants"),
        F.max("loaded_at").alias("loaded_at"),
        max_by("variants", "loaded_at").alias("contenders"),
    )
    latest_first_window = Window.partitionBy(*dataset.key).orderBy(
        *map(desc, VERSION_COLUMNS)
    )
    return (
        ingest_counts.withColumn(
            "wins", (row_number().over(latest_first_window) == 1).cast("bigint")
        )
        .groupBy("ingest_date")
        .agg(
            expr("sum(rows) AS row_count"),
            expr("sum(rows - variants) AS repeats"),
            expr("sum(wins) AS winners"),
            expr("sum(wins * (contenders - 1)) AS conflicts"),
            expr("sum(variants - wins * contenders) AS superseded"),
        )
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row and null counts, length bounds and approximate cardinality per string column."""
    unpivot_expr = (
        f"posexplode_outer(array({', '.join(map(sql_name, columns))})) AS (place, text)"
    )
    profile = (
        df.selectExpr(unpivot_expr)
        .groupBy("place")
        .agg(
            count("*").alias("row_count"),
            expr("count(*) - count(text) AS null_count"),
            F.min(length("text")).alias("min_length"),
            F.max(length("text")).alias("max_length"),
            hll_sketch_estimate(_distinct_sketch("text")).alias("distinct_values"),
        )
    )
    column_metadata = create_local_dataframe(
        df.sparkSession, enumerate(columns), "place int, column_name string"
    )
    count_columns = ["row_count", "null_count", "distinct_values"]
    return (
        column_metadata.join(profile, "place", "left")
        .drop("place")
        .fillna(0, count_columns)
    )


def estimate_key_growth(raw_staffing: DataFrame) -> DataFrame:
    """Estimate distinct providers and provider days, per ingest date and cumulatively.

    Cumulative counts merge one sketch per ingest date, so history is scanned once and no keys are
    shuffled.
    """
    keys = {"providers": ["provnum"], "provider_days": ["provnum", "workdate"]}
    sketches = raw_staffing.groupBy("ingest_date").agg(
        count("*").alias("row_count"),
        *(_distinct_sketch(*columns).alias(name) for name, columns in keys.items()),
    )
    cumulative_window = Window.orderBy("ingest_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    merged = sketches.withColumns(
        {f"{name}_so_far": hll_union_agg(name).over(cumulative_window) for name in keys}
    )
    sketch_columns = merged.drop("ingest_date", "row_count").columns
    return merged.withColumns(
        {name: zero_if_null(hll_sketch_estimate(name)) for name in sketch_columns}
    )


def _distinct_sketch(*columns: str) -> Column:
    """Build a HyperLogLog sketch over ``columns``, skipping rows where any of them is null.

    Values are hashed first so that empty strings are counted too.
    """
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    return hll_sketch_agg(
        when(expr(not_null_filter), xxhash64(*columns)), SKETCH_PRECISION
    )
