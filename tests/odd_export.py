"""Generate a small edge-case export: nulls, ties, duplicates, malformed text and one hot key.

All data, including the deliberately corrupted values, is synthetic test data.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from rosterlake.datasets import CLAIMS, DATASETS, PROVIDERS, STAFFING, Dataset, Field
from rosterlake.inputs import SCHEMAS
from rosterlake.sources.drive import DEFAULT_WATCHED_FOLDER
from tests.builders import (
    make_arrow_table,
    make_csv_text,
    make_drive_file,
    make_change_event,
)

REGISTERED_PROVIDER_IDS = [f"0{i}A" for i in range(14)]
UNREGISTERED_PROVIDER_IDS = [None, "", " ", "PENDING", "1a ", " 02A", "77Z"]
WORK_DATES = [
    date(2024, 3, 30) + timedelta(offset) for offset in (*range(24), *range(70, 95))
]
INGEST_DATES = [
    date(2024, 4, 1) + timedelta(weeks=weeks) for weeks in (0, 2, 8, 9, 11, 13, 15, 16)
]
LOAD_TIMESTAMPS = [datetime(2024, 7, day, 3, 10, 44, 250113) for day in (23, 24, 25)]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "0",
    "N/A",
    " 7.5 ",
    "12,5",
    "1e1",
    "-4.25",
    "NaN",
    "７",
    "7d",
    ".5",
]
EDGE_CASE_DATES = [
    None,
    "",
    "20240230",
    "2024-04-02",
    "20420402",
    "1979",
    "2024-6-1",
    "02240402",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "Oak",
    "oak ",
    "Elm",
    'The "Pines", Inc.',
    "a\\b",
    "Åbo",
    "\U0001f332",
]
COMMON_VALUES = {
    "state": ["XA", "XA", "XA", "XB", "xa", "XA ", None],
    "ownership_type": [
        "For profit",
        "for profit ",
        "Non profit - Residents' trust",
        None,
    ],
    "qm_rating": ["1", "2", "3.0", "5", None],
    "measure_code": ["521", "521.0", " 521", "0521", "522", "M521", None],
    "affiliated_entity_id": [None] * 30 + ["c1", " C1", "c2", " "],
    "legal_business_name": [None] * 30 + ["Oak LLC", "OAK LLC ", "Elm LLC", ""],
    "hrs_rndon": ["0", "0", "8"],
    "hrs_rnadmin": ["0", "0.0", "4"],
}


def write_edge_case_export(
    output_dir: Path, base_dir: str | None = None, seed: int = 7
) -> None:
    """Write the edge-case tables, appending rows from ``base_dir`` to the source data tables."""
    rng = random.Random(seed)
    files = list(_generate_drive_files(rng))
    tables = {
        STAFFING.bronze_table: _generate_history_rows(rng, STAFFING, 1500),
        PROVIDERS.bronze_table: _generate_history_rows(rng, PROVIDERS, 100),
        CLAIMS.bronze_table: _generate_history_rows(rng, CLAIMS, 90),
        "landing_files": _generate_landing_files(rng),
        "drive_files": files,
        "drive_changes": _generate_change_events(rng, files),
        "ingest_runs": _generate_runs(rng),
        "dashboard_selections": _generate_selections(rng),
    }
    for name, records in tables.items():
        rows = list(records)
        if base_dir and name not in ("ingest_runs", "dashboard_selections"):
            base_rows = pq.read_table(f"{base_dir}/{name}.parquet").to_pylist()
            rows += (
                row for row in base_rows if row.get("file_id") != DEFAULT_WATCHED_FOLDER
            )
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )


def _value(rng: random.Random, field: Field) -> str | None:
    is_edge_case = rng.random() < 0.12
    if field.name == "provider_id":
        return rng.choice(
            UNREGISTERED_PROVIDER_IDS
            if is_edge_case
            else REGISTERED_PROVIDER_IDS + REGISTERED_PROVIDER_IDS[:1] * 7
        )
    if field.raw_name in COMMON_VALUES:
        return rng.choice(COMMON_VALUES[field.raw_name])
    if field.conversion.sql_type == "date":
        date_format = "%Y%m%d" if field.name == "work_date" else "%Y-%m-%d"
        return (
            rng.choice(EDGE_CASE_DATES)
            if is_edge_case
            else rng.choice(WORK_DATES).strftime(date_format)
        )
    if field.conversion.sql_type == "string":
        return rng.choice(EDGE_CASE_STRINGS) if is_edge_case else "Oak"
    return (
        rng.choice(EDGE_CASE_NUMBERS) if is_edge_case else f"{rng.uniform(1, 60):.2f}"
    )


def _generate_history_rows(
    rng: random.Random, dataset: Dataset, n_records: int
) -> Iterator[dict]:
    for _ in range(n_records):
        row = {field.raw_name: _value(rng, field) for field in dataset.fields}
        row |= {
            "loaded_at": rng.choice(LOAD_TIMESTAMPS),
            "ingest_date": rng.choice(INGEST_DATES),
        }
        changed_field = rng.choice(dataset.fields)
        conflicting_row = row | {changed_field.raw_name: _value(rng, changed_field)}
        yield from rng.choice([[row], [row], [row, row], [row, conflicting_row]])


def _generate_csv(rng: random.Random, dataset: Dataset) -> str:
    fields = list(dataset.fields)
    fields = rng.choice(
        [fields, fields, fields[::-1], fields[:-1], [Field("note", ""), *fields]]
    )
    records = [
        [_value(rng, field) for field in fields] for _ in range(rng.choice([0, 9, 30]))
    ]
    ragged = [
        rng.choice([record] * 30 + [record[:8], record + ["x"]]) for record in records
    ]
    header = [field.raw_name.replace("_", " ").title() for field in fields]
    return rng.choice(["", "\ufeff"]) + make_csv_text(
        [header, [], *ragged], rng.choice(["\n", "\r\n"])
    )


def _generate_landing_files(rng: random.Random) -> Iterator[dict]:
    yield {
        "path": "raw/other.csv/ingest_date=2024-07-22/a.csv",
        "content": "a,b\n1,2\n",
    }
    for dataset in DATASETS:
        for ingest_date in ("2024-07-15", "2024-07-22", "2024-07-29", "2024-02-30"):
            partition_dir = f"raw/{dataset.name}.csv/ingest_date={ingest_date}"
            yield {"path": f"{partition_dir}/empty.csv", "content": ""}
            for name in ("a.csv", "b [2] 50%.txt", "_partial.csv"):
                yield {
                    "path": f"{partition_dir}/{name}",
                    "content": _generate_csv(rng, dataset),
                }


def _generate_drive_files(rng: random.Random) -> Iterator[dict]:
    folders = [DEFAULT_WATCHED_FOLDER, *(f"folder{i}" for i in range(8))]
    for i, name in enumerate(folders):
        parents = [folders[i - 1], rng.choice(folders[i:])]
        yield make_drive_file(
            name, name, None, mime_type="inode/directory", parents=parents
        )
    for i in range(60):
        dataset = rng.choice(DATASETS)
        content = rng.choice([None, *[_generate_csv(rng, dataset)] * 5])
        yield make_drive_file(
            f"file{i}",
            rng.choice(
                [f"{dataset.name}.csv"] * 4 + ["a/b.c.csv", ".csv", "x.", "Å é", "q?:*"]
            ),
            content,
            day=rng.choice([1, 9, 30]),
            mime_type=rng.choice(["text/csv"] * 6 + ["TEXT/CSV"]),
            parents=rng.choice(
                [folders[:1]] * 4 + [None, [], [None], rng.sample(folders, 2)]
            ),
            md5_checksum=content and hashlib.md5(content.encode()).hexdigest(),
        )


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2024, 7, 29, 6) + timedelta(hours=12 * rng.randrange(30))


def _generate_change_events(rng: random.Random, files: list[dict]) -> Iterator[dict]:
    overrides = [{}] * 6 + [{"removed": True}, {"change_type": "drive"}, {"file": None}]
    for file in rng.choices([*files, make_drive_file("deleted", "gone.csv")], k=200):
        yield make_change_event(file, _random_timestamp(rng), **rng.choice(overrides))


def _generate_runs(rng: random.Random) -> Iterator[dict]:
    for run_id, (full, persist) in enumerate(
        [(None, True), (True, None), (False, False)]
    ):
        flags = {"full_refresh": full, "persist_state": persist}
        yield {"run_id": run_id, "run_time": _random_timestamp(rng)} | flags


def _generate_selections(rng: random.Random) -> Iterator[dict]:
    for selection_id in range(16):
        yield {
            "selection_id": selection_id,
            "start_date": rng.choice(
                [None, WORK_DATES[0], WORK_DATES[9], WORK_DATES[30]]
            ),
            "end_date": rng.choice([None, WORK_DATES[9], WORK_DATES[-1]]),
            "weekdays_only": rng.choice([None, True, False]),
            "states": rng.choice(
                [None, [], [None], ["XA", "XA", None], ["XB", "') OR ('1'='1"]]
            ),
            "providers": rng.choice([None, [], REGISTERED_PROVIDER_IDS[:5]]),
        }
