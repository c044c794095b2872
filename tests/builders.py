"""Builders for small test inputs. All ids, names and figures in the tests are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, time
from itertools import count
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlake.datasets import CLAIMS, PROVIDERS, STAFFING, Dataset
from rosterlake.sources.drive import CHANGE_SCHEMA, DEFAULT_WATCHED_FOLDER, FILE_SCHEMA
from rosterlake.warehouse import Table, Warehouse

WEEK_1 = date(2024, 7, 1)
WEEK_2 = date(2024, 7, 8)
WEEK_3 = date(2024, 7, 15)


def make_arrow_table(records: Iterable[Mapping], schema: str) -> pa.Table:
    """Build an Arrow table from records, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(schema))
    )


def make_df(spark: SparkSession, records: Iterable[Mapping], schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(records, schema), StructType.fromDDL(schema)
    )


def bronze_rows(
    spark: SparkSession, dataset: Dataset, records: Iterable[Mapping]
) -> DataFrame:
    return make_df(spark, records, dataset.bronze_schema)


def make_staffing_row(
    provider, day, rn_hours, drop: date = WEEK_1, residents="10", **more
) -> dict:
    """Build a bronze staffing row loaded on its ingest date, ``drop``."""
    values = {
        "provnum": provider,
        "workdate": day,
        "hrs_rn": rn_hours,
        "mdscensus": residents,
    }
    return values | _make_version_fields(drop) | more


def provider(provider_id, beds="20", drop: date = WEEK_1, **more) -> dict:
    values = {PROVIDERS.raw_provider_id: provider_id, "number_of_certified_beds": beds}
    return values | _make_version_fields(drop) | more


def claim(provider_id, measure="521", score="20", drop: date = WEEK_1) -> dict:
    values = {
        CLAIMS.raw_provider_id: provider_id,
        "measure_code": measure,
        "observed_score": score,
    }
    return values | _make_version_fields(drop)


def seed_bronze(
    warehouse: Warehouse, days: Sequence[Mapping], **states: str | None
) -> None:
    """Append staffing rows, plus a provider record and a claim for each provider in ``states``."""
    records = {
        STAFFING: days,
        PROVIDERS: [
            provider(provider_id, state=state) for provider_id, state in states.items()
        ],
        CLAIMS: [claim(provider_id) for provider_id in states],
    }
    for dataset, rows in records.items():
        if rows:
            warehouse.bronze(dataset).append(
                bronze_rows(warehouse.spark, dataset, rows)
            )


def make_drive_file(
    file_id: str, name: str, content: str | None = "x", day: int = 1, **more
) -> dict:
    """Build a record for a CSV file in the watched folder, modified on the given day of July."""
    return {
        "file_id": file_id,
        "name": name,
        "content": content,
        "mime_type": "text/csv",
        "parents": [DEFAULT_WATCHED_FOLDER],
        "modified_time": datetime(2024, 7, day),
        "trashed": False,
    } | more


def make_change_event(file: Mapping, change_time: datetime, /, **more) -> dict:
    """Build a change feed event for a drive file."""
    metadata = {name: file[name] for name in ("name", "mime_type", "parents")}
    return {
        "file_id": file["file_id"],
        "change_type": "file",
        "change_time": change_time,
        "removed": False,
        "file": {"id": file["file_id"]} | metadata,
    } | more


def make_listing_df(spark: SparkSession, *files: Mapping) -> DataFrame:
    return make_df(spark, files, FILE_SCHEMA)


def make_change_feed_df(spark: SparkSession, *events: Mapping) -> DataFrame:
    return make_df(spark, events, CHANGE_SCHEMA)


def make_csv_text(
    rows: Iterable[Sequence[str | None]], line_terminator: str = "\n"
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def land_file(
    landing_dir: str | Path,
    dataset: Dataset,
    drop: date | str,
    content: str,
    name: str = "a.csv",
) -> Path:
    path = Path(landing_dir, "raw", f"{dataset.name}.csv", f"ingest_date={drop}", name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    return path


def read_landed_texts(warehouse: Warehouse) -> dict[str, str]:
    """Return the text of every landing zone file, including hidden ones, by relative path."""
    landing_dir = Path(warehouse.config.landing_dir)
    files = (path for path in landing_dir.rglob("*") if path.is_file())
    return {
        str(path.relative_to(landing_dir)): path.read_bytes().decode() for path in files
    }


def list_data_files(table: Table, partition: date | None = None) -> set[Path]:
    """List the Parquet files of a table or partition. Each write uses new file names."""
    folder = Path(
        table.location, f"{table.partition_by}={partition}" if partition else ""
    )
    return set(folder.rglob("*.parquet"))


@contextmanager
def stopped_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Simulate a crash just before the given call to a function, and expect the block to raise."""
    original: Callable = getattr(owner, name)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, fail_on_nth_call)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _make_version_fields(drop: date) -> dict:
    return {"loaded_at": datetime.combine(drop, time(6)), "ingest_date": drop}
