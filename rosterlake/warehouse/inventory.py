"""Warehouse inventory reports: row counts, column profiles and per-partition totals."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from rosterlake.functions.text import sql_name, sql_string
from rosterlake.operators.reshape import create_local_dataframe, union_all
from rosterlake.warehouse.tables import Database, Table


def row_counts(layers: Mapping[str, Database]) -> DataFrame:
    """Return the ``row_count`` of every catalog table in the given databases, in a single query."""
    return _describe_tables(
        layers,
        "row_count bigint",
        lambda table: table.read().selectExpr("count(*) AS row_count"),
    )


def profile_catalog_columns(layers: Mapping[str, Database]) -> DataFrame:
    """List every catalog column in the databases with its non-null count, ``filled_rows``."""
    schema = (
        "column_name string, data_type string, is_partition boolean, filled_rows bigint"
    )
    return _describe_tables(layers, schema, _profile_table_columns)


def partition_totals(
    df: DataFrame, provider_id_col: str, **totals: Column
) -> DataFrame:
    """Aggregate ``row_count``, distinct ``provider_count`` and ``totals`` by ``ingest_date``."""
    return df.groupBy("ingest_date").agg(
        count("*").alias("row_count"),
        count_distinct(provider_id_col).alias("provider_count"),
        *(total.alias(name) for name, total in totals.items()),
    )


def repair_and_report(table: Table, provider_id_col: str) -> DataFrame:
    """Register partitions added by other writers and return the totals for every partition."""
    known_partitions = set(table.partitions())
    table.repair()
    partition_rows = [(day, day not in known_partitions) for day in table.partitions()]
    return (
        create_local_dataframe(
            table.spark, partition_rows, "ingest_date date, newly_registered boolean"
        )
        .join(partition_totals(table.read(), provider_id_col), "ingest_date", "left")
        .fillna(0)
    )


def _describe_tables(
    layers: Mapping[str, Database], schema: str, describe: Callable[[Table], DataFrame]
) -> DataFrame:
    spark = next(iter(layers.values())).spark
    table_reports = (
        describe(database.table(name)).withColumns(
            {"layer": lit(layer), "table_name": lit(name)}
        )
        for layer, database in layers.items()
        for name in database.table_names()
    )
    empty_df = create_local_dataframe(
        spark, [], f"layer string, table_name string, {schema}"
    )
    return union_all([empty_df, *table_reports])


def _profile_table_columns(table: Table) -> DataFrame:
    # DESCRIBE lists all columns, then repeats the partition columns below "#" header rows.
    describe_rows = table.spark.sql(f"DESCRIBE TABLE {table.identifier}").collect()
    column_counts = Counter(
        row[:2] for row in describe_rows if not row.col_name.startswith("#")
    )
    structs_sql = ", ".join(
        f"named_struct('column_name', {sql_string(name)}, "
        f"'data_type', {sql_string(sql_type.removesuffix('_ntz'))}, "
        f"'is_partition', {occurrences > 1}, 'filled_rows', count({sql_name(name)}))"
        for (name, sql_type), occurrences in column_counts.items()
    )
    return (
        table.read()
        .selectExpr(f"array({structs_sql}) AS entries")
        .selectExpr("inline(entries)")
    )
