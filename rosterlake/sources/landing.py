"""The landing zone: CSV files at ``raw/<dataset>.csv/ingest_date=<yyyy-MM-dd>/<name>``.

Senders reorder, add and drop columns from file to file, while Spark's CSV reader applies one
column order to all files. So lines are parsed by position, each file's header is read on the side,
and two small lookups, from file to header and from header to positions, name the values.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    from_csv,
    get,
    isnotnull,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    xxhash64,
)

from rosterlake.datasets import DATASETS, Dataset, to_ddl
from rosterlake.functions.conversions import ISO_DATE
from rosterlake.functions.text import parse_header_names, sql_string
from rosterlake.operators.joins import lookup_join
from rosterlake.operators.reshape import create_local_dataframe
from rosterlake.sources.files import lines_after_header, list_files, with_header
from rosterlake.storage import (
    list_entry_names,
    escape_glob,
    list_partition_dates,
    materialize,
)

# A name that starts with an underscore or a dot marks an unfinished or hidden file.
DROP_PATH_PATTERN = r"raw/([^/]*)\.csv/ingest_date=([^/]*)/[^/_.][^/]*\z"
# Quotes are escaped by doubling them; a backslash is an ordinary character.
CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}
# With quoting disabled and a Unicode noncharacter as the delimiter, the CSV reader returns whole
# lines. Unlike the text reader, it can also skip each file's header.
LINE_OPTIONS = {"header": "true", "lineSep": "\n", "sep": "\ufdd0", "quote": ""}
# This logger emits a warning for every header skipped this way.
HEADER_LOGGER = "org.apache.spark.sql.catalyst.csv.CSVHeaderChecker"
# Spark's readers decompress or skip files with these extensions, regardless of content.
RESERVED_EXTENSIONS = (
    "gz",
    "gzip",
    "bz2",
    "deflate",
    "lz4",
    "snappy",
    "zst",
    "zstd",
    "_copying_",
)


@dataclass(frozen=True)
class LandedFiles:
    """Landed ``files`` (``path``, ``header``, ...) and their data ``lines`` (``path``, ``line``).

    Lines end at LF or CRLF, and blank lines are skipped. Lines from other files may be included.
    """

    files: DataFrame
    lines: DataFrame

    def records(self, dataset: Dataset, *file_columns: str) -> DataFrame:
        """Parse a dataset's string columns, adding ``ingest_date``, ``path`` and ``file_columns``.

        Unknown columns and extra fields are dropped; missing columns, missing fields and empty
        fields are null. Values are not trimmed or cast.
        """
        file_key = xxhash64("path").alias("file_key")
        layout_key = xxhash64("header").alias("layout")
        dataset_files = filter_drops(self.files, dataset)
        headers = dataset_files.select(layout_key, "header").distinct()
        layouts = materialize(_with_column_positions(headers, dataset))
        num_fields = layouts.selectExpr("max(array_max(positions))").first()[0] or 1
        positional_schema = to_ddl(
            {f"_{index}": "string" for index in range(num_fields)}
        )

        file_lookup = dataset_files.select(
            file_key, layout_key, "ingest_date", *file_columns
        )
        lines = lookup_join(self.lines.select("*", file_key), file_lookup, ["file_key"])
        column_exprs = (
            f"get(fields, positions[{index}] - 1) AS {name}"
            for index, name in enumerate(dataset.raw_names)
        )
        return (
            lookup_join(lines, layouts, ["layout"])
            .withColumn("line", from_csv("line", positional_schema, CSV_OPTIONS))
            .withColumn("fields", expr("array(line.*)"))
            .selectExpr(*column_exprs, "ingest_date", "path", *file_columns)
        )


def dataset_folder(landing_dir: str, dataset: Dataset) -> str:
    return f"{landing_dir}/raw/{dataset.name}.csv"


def with_path_metadata(files: DataFrame) -> DataFrame:
    """Add ``dataset`` and ``ingest_date`` from each ``path``; a missing or invalid date is null."""
    return files.withColumns(
        {
            name: regexp_extract("path", f"^{DROP_PATH_PATTERN}", group)
            for group, name in enumerate(("dataset", "ingest_date"), start=1)
        }
    ).withColumn("ingest_date", expr(ISO_DATE.sql("ingest_date")))


def filter_drops(
    files: DataFrame, dataset: Dataset, start_date: date = date.min
) -> DataFrame:
    """Filter to the dataset's file drops on or after ``start_date``, adding path metadata."""
    date_filter = f"ingest_date >= DATE '{start_date.isoformat()}'"
    return (
        with_path_metadata(files)
        .filter(col("dataset") == dataset.name)
        .filter(date_filter)
    )


def list_drops(spark: SparkSession, landing_dir: str, dataset: Dataset) -> DataFrame:
    """List the ``path`` and ``version`` of every file in a dataset's date partitions."""
    return list_paths(
        spark, landing_dir, _list_date_folders(spark, landing_dir, dataset)
    )


def list_paths(
    spark: SparkSession, landing_dir: str, paths: Collection[str]
) -> DataFrame:
    """List the ``path`` and ``version`` of every file at or under the given landing zone paths."""
    return list_files(
        create_local_dataframe(spark, zip(paths), "path string"), landing_dir
    )


def read_drops(
    spark: SparkSession, landing_dir: str, dataset: Dataset, start_date: date = date.min
) -> DataFrame:
    """Read a dataset's file drops on or after ``start_date``, pruning earlier partitions."""
    folders = _list_date_folders(spark, landing_dir, dataset, start_date)
    return _open(list_paths(spark, landing_dir, folders), landing_dir, folders).records(
        dataset
    )


def open_files(files: DataFrame, landing_dir: str) -> LandedFiles:
    """Open files by ``path`` without listing directories. Paths are collected to the driver."""
    supported_files = (
        files.filter(~_has_unsupported_name("path")).select("path").collect()
    )
    return _open(files, landing_dir, [row.path for row in supported_files])


def open_landing_zone(spark: SparkSession, landing_dir: str) -> LandedFiles:
    """Return all landing zone files, with the lines of those that belong to a dataset."""
    top_level_paths = [
        f"raw/{name}" for name in list_entry_names(spark, f"{landing_dir}/raw")
    ]
    folders = [
        path
        for dataset in DATASETS
        for path in _list_date_folders(spark, landing_dir, dataset)
    ]
    return _open(list_paths(spark, landing_dir, top_level_paths), landing_dir, folders)


def from_texts(texts: DataFrame) -> LandedFiles:
    """Build ``LandedFiles`` from rows of ``path`` and ``content``."""
    lines = split(regexp_replace("content", r"\A\ufeff", ""), r"\r?\n|\r\z")
    nonblank_lines = F.filter(lines, lambda line: line.rlike(r"[^\x00-\x20]"))
    numbered_lines = texts.select(
        "path", posexplode(nonblank_lines).alias("number", "line")
    )
    return LandedFiles(
        texts.select("path", get(nonblank_lines, 0).alias("header")),
        numbered_lines.filter("number > 0").drop("number"),
    )


def _list_date_folders(
    spark: SparkSession, landing_dir: str, dataset: Dataset, start_date: date = date.min
) -> list[str]:
    dates = sorted(
        list_partition_dates(spark, dataset_folder(landing_dir, dataset), "ingest_date")
    )
    return [
        f"raw/{dataset.name}.csv/ingest_date={day}"
        for day in dates
        if day >= start_date
    ]


def _open(listing: DataFrame, landing_dir: str, paths: Collection[str]) -> LandedFiles:
    """Read headers and the lines at ``paths``, preferring Spark's reader to split large files."""
    spark = listing.sparkSession
    repartitioned = listing.repartition(spark.sparkContext.defaultParallelism, "path")
    files = materialize(with_header(repartitioned, landing_dir))
    lines = create_local_dataframe(spark, [], "path string, line string")
    if paths:
        locations = [escape_glob(f"{landing_dir}/{path}") for path in paths]
        reader = spark.read.schema("line string").options(**LINE_OPTIONS)
        uri = "substring_index(_metadata.file_path, '/', -4)"
        lines = (
            reader.csv(locations, recursiveFileLookup=True)
            .filter(~_has_unsupported_name("_metadata.file_path"))
            .selectExpr(
                f"if(contains({uri}, '%'), url_decode(replace({uri}, '+', '%2B')), {uri}) AS path",
                r"if(endswith(line, '\r'), substring_index(line || '\n', '\r\n', 1), line) AS line",
            )
        )
    unsupported_files = with_path_metadata(files).filter(
        isnotnull("ingest_date") & _has_unsupported_name("path")
    )
    if not unsupported_files.isEmpty():
        lines = lines.union(lines_after_header(unsupported_files, landing_dir))
    return LandedFiles(files, lines)


def _has_unsupported_name(path_col: str) -> Column:
    """Check for file names that Spark's readers may mishandle: a reserved extension or a colon."""
    name = substring_index(path_col, "/", -1)
    extension = lower(substring_index(name, ".", -1))
    return name.contains(":") | extension.isin(*RESERVED_EXTENSIONS)


def _with_column_positions(headers: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the 1-based ``positions`` of the dataset's columns per ``layout``; 0 if absent."""
    expected_names = f"array({', '.join(map(sql_string, dataset.raw_names))})"
    positions = f"transform({expected_names}, name -> int(array_position(names, name))) AS positions"
    # Exploding a single-element array keeps the optimizer from reparsing the header per column.
    names = explode(array(parse_header_names(col("header"))))
    return headers.withColumn("names", names).selectExpr("layout", positions)
