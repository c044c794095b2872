"""Pre-load audits of the shared drive and the landing zone."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    count_distinct,
    create_map,
    explode,
    expr,
    lit,
    size,
    split,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from rosterlake.datasets import DATASETS, Dataset
from rosterlake.functions.dates import date_in_predicate
from rosterlake.functions.text import csv_field_count, parse_header_names
from rosterlake.operators.graph import compute_descendant_depths
from rosterlake.operators.joins import lookup_join
from rosterlake.operators.reshape import union_labelled
from rosterlake.operators.timeseries import collect_distinct_dates
from rosterlake.sources.drive import (
    CSV_MIME_TYPE,
    filter_csv_files,
    dataset_from_file_name,
    latest_file_per_dataset,
)
from rosterlake.sources.landing import LandedFiles, with_path_metadata


def validate_landed_files(landed: LandedFiles) -> DataFrame:
    """Validate each file's header and records against its dataset's schema.

    ``status`` is the first match among 'ignored' (no known dataset would load it), 'empty',
    'schema_drift' (missing or unknown columns), 'reordered', 'ragged' (too few or too many fields)
    and 'ok'. Lines are counted by file and field count within each task, so any file size works.
    """
    width_counts = (
        landed.lines.groupBy("path", csv_field_count(col("line")).alias("width"))
        .count()
        .groupBy("path")
        .agg(collect_list(struct("width", "count")).alias("widths"))
    )
    columns_by_dataset = create_map(
        *(lit(text) for ds in DATASETS for text in (ds.name, ",".join(ds.raw_names)))
    )
    is_recognised = col("ingest_date").isNotNull() & col("expected").isNotNull()
    header = col("header")
    parsed = (
        with_path_metadata(landed.files.join(width_counts, "path", "left"))
        .withColumn(
            "expected", split(try_element_at(columns_by_dataset, "dataset"), ",")
        )
        .withColumn("header", coalesce(parse_header_names(header), array()))
    )

    def count_records(condition: str) -> Column:
        merge_expr = f"(n, tally) -> n + if({condition}, tally.count, 0)"
        return expr(f"coalesce(aggregate(widths, 0L, {merge_expr}), 0)")

    unknown_columns = F.filter(header, lambda name: ~array_contains("expected", name))
    counts = {
        "records": count_records("true"),
        "short_records": count_records("tally.width < size(header)"),
        "long_records": count_records("tally.width > size(header)"),
        "missing_columns": size(array_except("expected", header)),
        "unknown_columns": size(unknown_columns),
    }
    status = (
        when(~is_recognised, "ignored")
        .when(col("records") == 0, "empty")
        .when(col("missing_columns") + col("unknown_columns") > 0, "schema_drift")
        .when(header != col("expected"), "reordered")
        .when(col("short_records") + col("long_records") > 0, "ragged")
        .otherwise("ok")
    )
    file_stats = parsed.withColumns(
        {name: when(is_recognised, count) for name, count in counts.items()}
    )
    return file_stats.select(
        "path",
        *(
            when(is_recognised, col(name)).alias(name)
            for name in ("dataset", "ingest_date")
        ),
        status.alias("status"),
        *counts,
    )


def compute_load_backlog(
    landed: LandedFiles, bronze: Mapping[Dataset, DataFrame]
) -> DataFrame:
    """Reconcile bronze with the landing zone for each table and ingest date with landed records.

    ``status`` is 'not_loaded', 'differs' (landed again since the load) or 'loaded'. The next
    incremental load must start from the earliest date that is not 'loaded'. Contents are
    compared using an order-independent checksum, the sum of the row hashes.
    """

    def reconcile(dataset: Dataset) -> DataFrame:
        row_hash = xxhash64(to_json(array(*dataset.raw_names)))
        checksum = F.sum(row_hash.cast("decimal(28)"))
        landed_stats = (
            landed.records(dataset)
            .groupBy("ingest_date")
            .agg(
                count_distinct("path").alias("files"),
                F.count("*").alias("landed_records"),
                checksum.alias("due"),
            )
        )
        bronze_stats = (
            bronze[dataset]
            .filter(date_in_predicate("ingest_date", ingest_dates))
            .groupBy("ingest_date")
        )
        bronze_stats = bronze_stats.agg(
            F.count("*").alias("count"), checksum.alias("held")
        )
        return landed_stats.join(bronze_stats, "ingest_date", "left").selectExpr(
            *landed_stats.drop("due").columns,
            "coalesce(count, 0) AS bronze_rows",
            "nvl2(held, if(held = due, 'loaded', 'differs'), 'not_loaded') AS status",
        )

    [ingest_dates] = collect_distinct_dates(
        with_path_metadata(landed.files), "ingest_date"
    )
    return union_labelled(
        "table_name", {ds.bronze_table: reconcile(ds) for ds in bronze}
    )


def find_path_collisions(files: DataFrame, folder_id: str) -> DataFrame:
    """Find CSV files in the folder that a full refresh skips because of a landing path collision.

    ``same_content`` uses the drive's checksums to distinguish harmless duplicates from data loss.
    """
    dataset = dataset_from_file_name(col("name")).alias("dataset")
    csv_files = filter_csv_files(files, folder_id).select(
        dataset, "file_id", "name", "modified_time", "md5_checksum"
    )
    latest_files = latest_file_per_dataset(csv_files, "md5_checksum").selectExpr(
        "dataset", "file_id AS landed_file_id", "md5_checksum AS landed_checksum"
    )
    return (
        lookup_join(csv_files, latest_files, ["dataset"])
        .filter("file_id != landed_file_id")
        .withColumn("same_content", col("md5_checksum") == col("landed_checksum"))
        .drop("md5_checksum", "landed_checksum")
    )


def find_nested_csv_files(files: DataFrame, folder_id: str) -> DataFrame:
    """Recursively find the CSV files under a folder.

    Ingestion skips files deeper than depth 1, so those are flagged as ``overlooked``.
    """
    edges = files.select(
        col("file_id").alias("item"), explode("parents").alias("parent")
    )
    depths = compute_descendant_depths(edges, folder_id).withColumnRenamed(
        "item", "file_id"
    )
    return (
        files.filter(col("mime_type") == CSV_MIME_TYPE)
        .join(depths, "file_id")
        .selectExpr("file_id", "name", "depth", "depth > 1 AS overlooked")
    )
