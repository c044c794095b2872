"""External Parquet tables, written by column name and registered in Spark's catalog.

Every write is staged and then committed through a journal, so a failed write leaves the table
unchanged. Different tables can be written concurrently, but each supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from rosterlake import storage
from rosterlake.functions.dates import date_in_predicate
from rosterlake.functions.text import sql_name, sql_string
from rosterlake.operators.reshape import create_local_dataframe
from rosterlake.session import get_scan_limit
from rosterlake.warehouse.journal import JournalEntry, Journal


@dataclass(frozen=True)
class Database:
    """A catalog database whose tables are stored in ``<warehouse_dir>/<name>.db``."""

    spark: SparkSession
    catalog: str
    name: str
    warehouse_dir: str

    @property
    def identifier(self) -> str:
        return f"{sql_name(self.catalog)}.{sql_name(self.name)}"

    @property
    def location(self) -> str:
        return f"{self.warehouse_dir}/{self.name}.db"

    def create(self) -> None:
        location = _location_clause(self.spark, self.location)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.identifier} {location}")

    def table(self, name: str, partition_by: str | None = None) -> Table:
        return Table(self, name, partition_by)

    def table_names(self) -> list[str]:
        """Return the names of this database's tables and views in the catalog."""
        tables = self.spark.sql(f"SHOW TABLES IN {self.identifier}").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def attach(self) -> list[str]:
        """Register table folders missing from the catalog; return the names skipped as empty."""
        registered_tables = self.table_names()
        empty_tables = []
        for name in storage.list_subfolders(self.spark, self.location):
            if name in registered_tables or name.startswith("_"):
                continue
            location = self.table(name).location
            try:
                df = self.spark.read.parquet(storage.escape_glob(location))
            except AnalysisException as error:
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
                empty_tables.append(name)
                continue
            folders = (
                folder.partition("=")
                for folder in storage.list_subfolders(self.spark, location)
            )
            partition_by = next(
                (column for column, separator, _ in folders if separator), None
            )
            self.table(name, partition_by).declare_like(df)
        return empty_tables


@dataclass(frozen=True)
class Table:
    """A database table, optionally partitioned by a single non-null date column.

    Its files may contain ``hidden`` string metadata columns that are not in the catalog schema.
    """

    database: Database
    name: str
    partition_by: str | None = None
    hidden: tuple[str, ...] = ()

    @property
    def spark(self) -> SparkSession:
        return self.database.spark

    @property
    def identifier(self) -> str:
        return f"{self.database.identifier}.{sql_name(self.name)}"

    @property
    def location(self) -> str:
        return f"{self.database.location}/{self.name}"

    def declare(self, schema: str) -> None:
        """Register the table at its location, including any existing files. Idempotent."""
        storage.make_folder(self.spark, self.location)
        partition_clause = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({schema}) USING parquet "
            f"{partition_clause} {_location_clause(self.spark, self.location)}"
        )
        self.repair()

    def declare_like(self, df: DataFrame) -> None:
        """Register the table with the schema of ``df``, without writing any data."""
        self.declare(df.schema.toNullable().toDDL())

    def repair(self) -> None:
        """Sync the catalog with the table's partition folders, without touching any data file.

        This needs one directory listing, whereas ``MSCK REPAIR TABLE`` would list every file.
        """
        if self.partition_by:
            stored = storage.list_partition_dates(
                self.spark, self.location, self.partition_by
            )
            registered = set(self.partitions())
            self._alter_partitions("ADD IF NOT EXISTS", stored - registered)
            self._alter_partitions("DROP IF EXISTS", registered - stored)
        self.spark.catalog.refreshTable(self.identifier)

    def partitions(self) -> list[date]:
        """Return the partition values registered in the catalog."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
        return sorted(
            date.fromisoformat(row.partition.partition("=")[2]) for row in rows
        )

    def read(self, partitions: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        df = self.spark.table(self.identifier)
        return (
            df
            if partitions is None
            else df.filter(date_in_predicate(self.partition_by, partitions))
        )

    def read_with_hidden(self, partitions: Collection[date]) -> DataFrame:
        """Read the given partitions with the ``hidden`` columns, null where a file lacks them."""
        schema = self._schema_with(self.hidden)
        existing = set(partitions) & set(self.partitions())
        if not existing:
            return create_local_dataframe(self.spark, [], schema.toDDL())
        folders = (
            f"{self.location}/{self.partition_by}={day}" for day in sorted(existing)
        )
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        return reader.parquet(*map(storage.escape_glob, folders))

    def read_since(self, start_date: date) -> DataFrame:
        """Read the partitions dated on or after ``start_date``."""
        return self.read().filter(col(self.partition_by) >= start_date)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files; large partitions are split."""
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    @contextmanager
    def change(self) -> Iterator[StagedChange]:
        """Stage writes to this and other tables in the database, then commit them together.

        If the block raises, no table changes. If the commit is interrupted, this table's
        ``recover`` or next write completes it for all of them.
        """
        self._journal.complete(self._register)
        with self._journal.staging_folder() as folder:
            change = StagedChange(JournalEntry(folder))
            yield change
            self._journal.note(change.entry)
            self._journal.complete(self._register)

    def create_as(self, df: DataFrame) -> None:
        """Create the table from ``df``, replacing any table or view with the same name."""
        with self.change() as change:
            change.create(self, self.clustered(df))

    def create_view(self, query: str) -> None:
        """Create a view from ``query``, replacing any table or view with the same name."""
        self._unregister()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.identifier} AS {query}")

    def overwrite(self, df: DataFrame, cluster: bool = True) -> None:
        """Overwrite the whole table. See ``overwrite_partitions`` for ``cluster``."""
        with self.change() as change:
            change.replace(self, self.clustered(df) if cluster else df)

    def overwrite_partitions(self, df: DataFrame, cluster: bool = True) -> set[date]:
        """Overwrite only the partitions present in ``df`` and return their dates.

        Disable ``cluster`` to avoid a shuffle if the rows are already grouped by partition.
        """
        with self.change() as change:
            return change.replace_partitions(
                self, self.clustered(df) if cluster else df
            )

    def append(self, df: DataFrame, cluster: bool = True) -> None:
        """Append rows as new files. See ``overwrite_partitions`` for ``cluster``."""
        with self.change() as change:
            change.add(self, self.clustered(df) if cluster else df)

    def rewrite(self, df: DataFrame, partitions: Collection[date] = ()) -> None:
        """Overwrite the table with rows derived from its own data, which need no shuffle.

        For a partitioned table, this overwrites the partitions present in ``df`` and drops any
        others listed in ``partitions``.
        """
        with self.change() as change:
            if self.partition_by:
                change.replace_partitions(self, df, partitions)
            else:
                change.replace(self, df)

    def recover(self) -> None:
        """Complete any interrupted commit and sync the catalog. Call before deriving new rows."""
        self._journal.complete(self._register)
        self.repair()

    def replaced_since(self, watermark: str) -> tuple[str, set[date]]:
        """Return the next watermark and the partitions replaced or dropped since ``watermark``."""
        folders = self._journal.replacements()
        committed = list(folders)[:-1] if self._journal.is_pending() else folders
        new_folders = {name: folders[name] for name in committed if name > watermark}
        dates = (
            storage.list_partition_dates(
                self.spark, f"{folder}/{self.name}", self.partition_by
            )
            for folder in new_folders.values()
        )
        return max(new_folders, default=watermark), set().union(*dates)

    def has_set_aside(self, partition: str, file_name: str) -> bool:
        """Return whether a commit has replaced the given file in the given partition folder."""
        folders = self._journal.replacements().values()
        paths = (
            f"{folder}/{self.name}/{partition}/{file_name}"
            for folder in reversed(folders)
        )
        return any(storage.exists(self.spark, path) for path in paths)

    def by_name(self, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table schema by name; ``insertInto`` would match by position."""
        schema = self._schema_with([name for name in self.hidden if name in df.columns])
        if mismatched := set(df.columns) ^ set(schema.names):
            raise ValueError(
                f"rows for {self.name} lack or add columns: {sorted(mismatched)}"
            )
        return df.to(schema)

    def _schema_with(self, hidden: Collection[str]) -> StructType:
        return StructType(
            [*self.read().schema, *(StructField(n, StringType()) for n in hidden)]
        )

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, self.database.location, self.name)

    def _register(self, entry: JournalEntry) -> None:
        for name, metadata in entry.tables.items():
            table = self.database.table(name, metadata["partition_by"])
            if metadata["schema"]:
                table._unregister()
                table.declare(metadata["schema"])
            elif self.spark.catalog.tableExists(table.identifier):
                table.repair()

    def _alter_partitions(self, action: str, values: Collection[date]) -> None:
        if values:
            separator = " " if action.startswith("ADD") else ", "
            specs = separator.join(map(self._partition_spec, sorted(values)))
            self.spark.sql(f"ALTER TABLE {self.identifier} {action} {specs}")

    def _partition_spec(self, value: date) -> str:
        return f"PARTITION ({self.partition_by} = DATE '{value}')"

    def _unregister(self) -> None:
        if self.spark.catalog.tableExists(self.identifier):
            is_view = self.spark.catalog.getTable(self.identifier).tableType == "VIEW"
            self.spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} {self.identifier}")


@dataclass(frozen=True)
class StagedChange:
    """Writes not yet visible to readers, at most one per table. Rows are not repartitioned."""

    entry: JournalEntry

    def create(self, table: Table, df: DataFrame) -> DataFrame:
        """Stage a new table with the schema of ``df`` and return the staged rows."""
        schema = df.schema.toNullable().toDDL()
        folder = self._write(table, df, schema)
        self.entry.staged.append(table.name)
        return table.spark.read.schema(schema).parquet(storage.escape_glob(folder))

    def replace(self, table: Table, df: DataFrame) -> None:
        self._write(table, table.by_name(df))
        self.entry.staged.append(table.name)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection[date] = ()
    ) -> set[date]:
        """Stage and return the partitions in ``df``; the rest of ``partitions`` will be dropped."""
        folder = self._write(table, table.by_name(df))
        written = storage.list_partition_dates(table.spark, folder, table.partition_by)
        prefix = f"{table.name}/{table.partition_by}="
        self.entry.staged.extend(f"{prefix}{day}" for day in sorted(written))
        self.entry.dropped.extend(
            f"{prefix}{day}" for day in sorted(set(partitions) - written)
        )
        return written

    def add(self, table: Table, df: DataFrame) -> None:
        folder = self._write(table, table.by_name(df))
        subdirs = (
            f"{table.name}/{name}"
            for name in storage.list_subfolders(table.spark, folder)
        )
        for subdir in subdirs if table.partition_by else [table.name]:
            names = storage.list_entry_names(
                table.spark, f"{self.entry.folder}/{subdir}"
            )
            self.entry.staged.extend(
                f"{subdir}/{n}" for n in names if n.endswith(".parquet")
            )

    def _write(self, table: Table, df: DataFrame, schema: str | None = None) -> str:
        folder = f"{self.entry.folder}/{table.name}"
        # A row group cannot be split across tasks, so a larger one would exceed the scan limit.
        writer = df.write.option("parquet.block.size", get_scan_limit(table.spark))
        writer.parquet(folder, partitionBy=table.partition_by, compression="snappy")
        self.entry.tables[table.name] = {
            "partition_by": table.partition_by,
            "schema": schema,
        }
        return folder


def _location_clause(spark: SparkSession, location: str) -> str:
    return f"LOCATION {sql_string(storage.qualify_path(spark, location))}"
