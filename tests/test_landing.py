"""Tests for reading landed CSV files by header name. The malformed files are synthetic."""

from __future__ import annotations

import gzip
import random

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from rosterlake.audits.files import validate_landed_files
from rosterlake.datasets import CLAIMS, STAFFING
from rosterlake.functions.text import parse_header_names
from rosterlake.operators.reshape import create_local_dataframe
from rosterlake.sources.landing import from_texts, open_landing_zone, read_drops
from tests.builders import WEEK_1, WEEK_2, make_csv_text, land_file
from tests.comparison import assert_rows_equal

# Maps each file name to its content and expected (provider name, city, state) records.
CSV_CASES = {
    "plain": ("Provider Name,City/Town,State\nOak,Aby,XA\n", [("Oak", "Aby", "XA")]),
    "reordered": (
        "STATE,PROVIDER NAME,CITY/TOWN\r\nXA,Oak,Aby",
        [("Oak", "Aby", "XA")],
    ),
    "drifted": ("Note,State\nnew,XA\n", [(None, None, "XA")]),
    "wide": (
        make_csv_text([[*range(40), "State"], [*range(40), "XA"]]),
        [(None, None, "XA")],
    ),
    "marked": ('\ufeff"State"\nXA\n', [(None, None, "XA")]),
    "blank lines": ("\ufeff\n\r\nState\n\nXA\n\nXA\n\n", [(None, None, "XA")] * 2),
    "ragged": (
        "State,City/Town\nXA\nXB,Aby,extra\n",
        [(None, None, "XA"), (None, "Aby", "XB")],
    ),
    "quoted": (
        'Provider Name,State\n"a ""b"", c\\",XA\n',
        [('a "b", c\\', None, "XA")],
    ),
    "empty fields": ('Provider Name,City/Town,State\n"",, \n', [(None, None, " ")]),
    "like a comment": ("Provider Name\n#1 Care\n", [("#1 Care", None, None)]),
    "like the header": ("State\nState\n", [(None, None, "State")]),
    "no known column": ("Note\nnew\n", [(None, None, None)]),
    "lone return": (
        'State,City/Town\nXA,"a\rb"\r\nc\rd,"e\r"\n',
        [(None, "a\rb", "XA"), (None, "e\r", "c\rd")],
    ),
    "header only": ("State\n", []),
    "empty": ("", []),
}
# Plain-text files with names that Spark's built-in readers would misinterpret.
EDGE_CASE_FILENAMES = ("a.csv.gz", "drop 06:00.csv", "a._COPYING_", "1+1 100%.csv")
CSV_CASES |= dict.fromkeys(EDGE_CASE_FILENAMES, CSV_CASES["lone return"])


def write_landing_files(landing_dir) -> list[tuple]:
    """Write ``CSV_CASES`` and return the expected (path, provider name, city, state) rows."""
    expected = []
    for name, (content, records) in CSV_CASES.items():
        path = land_file(landing_dir, CLAIMS, WEEK_1, content, name)
        expected += [
            (str(path.relative_to(landing_dir)), *record) for record in records
        ]
    return expected


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path, any_size):
    expected = write_landing_files(tmp_path)
    actual_df = read_drops(spark, str(tmp_path), CLAIMS)
    assert_rows_equal(
        actual_df.select("path", "provider_name", "city_town", "state"), expected
    )


def test_file_split_across_partitions_round_trips(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "8k")
    rng = random.Random(6)
    records = [
        tuple(
            "".join(rng.choices('a ,"\\é#', k=rng.randrange(5))) or None
            for _ in CLAIMS.fields
        )
        for _ in range(1000)
    ]
    land_file(
        tmp_path,
        CLAIMS,
        WEEK_1,
        make_csv_text(row[::-1] for row in [CLAIMS.raw_names, *records]),
    )
    actual_df = read_drops(spark, str(tmp_path), CLAIMS).select(*CLAIMS.raw_names)
    assert actual_df.select(spark_partition_id()).distinct().count() > 4
    assert_rows_equal(actual_df, records)

    landing_zone = open_landing_zone(spark, str(tmp_path))
    assert landing_zone.lines.select(spark_partition_id()).distinct().count() > 4
    assert_rows_equal(
        validate_landed_files(landing_zone).select("status", "records"),
        [("reordered", 1000)],
    )


def test_validation_record_counts_match_loaded_records(spark, tmp_path):
    write_landing_files(tmp_path)
    partition_dir = f"raw/{CLAIMS.name}.csv/ingest_date={WEEK_1}"
    file_rows = [
        (f"{partition_dir}/{name}", content) for name, (content, _) in CSV_CASES.items()
    ]
    expected = [
        (f"{partition_dir}/{name}", len(records))
        for name, (_, records) in CSV_CASES.items()
    ]
    exported_zone = from_texts(
        create_local_dataframe(spark, file_rows, "path string, content string")
    )
    for landing_zone in (open_landing_zone(spark, str(tmp_path)), exported_zone):
        assert_rows_equal(
            validate_landed_files(landing_zone).select("path", "records"), expected
        )


def test_reads_only_visible_files_in_valid_date_partitions(spark, tmp_path):
    landing_dir = tmp_path / "zone [1] 50%"
    land_file(landing_dir, CLAIMS, WEEK_2, "State\nkept\n", "any name {1}")
    land_file(landing_dir, CLAIMS, WEEK_2, "", "b.csv.gz").write_bytes(
        gzip.compress(b"State\npacked\n")
    )
    land_file(landing_dir, STAFFING, WEEK_2, "State\nother dataset\n")
    for ingest_date in (WEEK_1, "2024-09-31", "20240901", "2024-9-1"):
        land_file(landing_dir, CLAIMS, ingest_date, "State\nearly or undated\n")
    for name in ("_upload.csv", "_a=b.csv", ".hidden.csv", "nested/a.csv"):
        land_file(landing_dir, CLAIMS, WEEK_2, "State\nhidden\n", name)
    actual_df = read_drops(spark, str(landing_dir), CLAIMS, WEEK_2).select(
        "state", "ingest_date"
    )
    assert_rows_equal(actual_df, [("kept", WEEK_2), ("packed", WEEK_2)])


@pytest.mark.parametrize("name", [None, "_upload.csv", "empty.csv"])
def test_landing_zone_without_records_returns_empty_dataframe(spark, tmp_path, name):
    if name:
        land_file(tmp_path, CLAIMS, WEEK_1, "", name)
    actual_df = read_drops(spark, str(tmp_path), CLAIMS)
    assert actual_df.columns == [*CLAIMS.raw_names, "ingest_date", "path"]
    assert actual_df.collect() == []


def test_long_headers_are_shortened(spark):
    column_by_header = {
        "CMS Certification Number (CCN)": "cms_certification_number_ccn",
        "Number of Certified Beds": "number_of_certified_beds",
        "Reported RN Staffing Hours per Resident per Day": "reported_rn_hrs_resday",
        "Number of administrators who have left the nursing home": "administrators_who_have_left",
        "City, Town": "city_town",
    }
    column_names = (
        spark.range(1)
        .select(parse_header_names(lit(make_csv_text([column_by_header], ""))))
        .first()[0]
    )
    assert column_names == list(column_by_header.values())


def test_validation_reports_first_failed_check(spark, tmp_path):
    header = CLAIMS.raw_names
    record = ['a "b", c'] * len(CLAIMS.fields)
    files = {
        "ok": [header, record],
        "empty": [header[1:]],
        "schema_drift": [[*header, "note"], record],
        "reordered": [header[::-1], record[1:]],
        "ragged": [header, record[1:]],
        "nested/ignored": [header, record],
    }
    for name, lines in files.items():
        land_file(tmp_path, CLAIMS, WEEK_1, make_csv_text(lines), name)
    results = validate_landed_files(open_landing_zone(spark, str(tmp_path))).collect()
    assert len(results) == len(files)
    assert all(row.path.endswith(f"/{row.status}") for row in results)
