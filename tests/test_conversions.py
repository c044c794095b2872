"""Tests for parsing raw strings as numbers and dates. The malformed values are synthetic."""

from __future__ import annotations

import math
import random
import re
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from rosterlake.datasets import Field, to_ddl
from rosterlake.functions.conversions import (
    COMPACT_DATE,
    DOUBLE,
    INT,
    ISO_DATE,
    LOOSE_DATE,
)
from rosterlake.functions.dates import date_in_predicate, timestamp_literal
from rosterlake.operators.casting import MIN_ARRAY_COLUMNS, convert_columns
from rosterlake.operators.reshape import create_local_dataframe

# Maps each input string to its expected (int, double) values.
NUMBER_CASES = {
    "007": (7, 7.0),
    "\t7.5 ": (7, 7.5),
    "+5": (5, 5.0),
    "-1.5": (-1, -1.5),
    ".5": (0, 0.5),
    "5.": (5, 5.0),
    "1e3": (None, 1000.0),
    "2147483647.9": (2147483647, 2147483647.9),
    "-2147483648": (-2147483648, -2147483648.0),
    "99999999999": (None, 99999999999.0),
    "0.99999999999999999999": (0, 1.0),
}
INVALID_NUMBERS = [
    None,
    "",
    " ",
    ".",
    "-",
    "N/A",
    "12,5",
    "1.2.3",
    "1-2",
    "7d",
    "0x1p3",
    "１２",
    "\x017",
]
NON_FINITE_NUMBERS = ["NaN", "inf", "-Infinity", "1e999", "9" * 400]

# Maps each input string to its expected (compact, ISO, loose) date values.
APRIL_1 = date(2024, 4, 1)
DATE_CASES = {
    "20240401": (APRIL_1, None, None),
    "2024-04-01": (None, APRIL_1, APRIL_1),
    "2024-4-1": (None, None, APRIL_1),
    "2024-04-01 10:30:00": (None, None, APRIL_1),
    "1979": (None, None, date(1979, 1, 1)),
    "20240229": (date(2024, 2, 29), None, None),
    "02240401": (date(224, 4, 1), None, None),
}
INVALID_DATES = [
    None,
    "",
    "20230229",
    "2024-02-30",
    " 20240401",
    "20240401\n",
    "00000101",
    "04/01/2024",
]


def converted(spark, rows, conversions):
    names = [f"text_{index}" for index in range(len(conversions))]
    raw_df = create_local_dataframe(spark, rows, to_ddl(dict.fromkeys(names, "string")))
    fields = list(map(Field, names, names, conversions))
    return [tuple(row) for row in convert_columns(raw_df.coalesce(1), fields).collect()]


def reference_parse_number(text):
    """Parse ``text`` into its expected (int, double) values in pure Python."""
    match = re.fullmatch(
        r"\s*([+-]?(?:\d+\.?\d*|\.\d+))([eE][+-]?\d+)?\s*", text, re.ASCII
    )
    if not match:
        return None, None
    int_value = int(Decimal(match[1]))
    is_valid_int = not match[2] and -(2**31) <= int_value < 2**31
    return int_value if is_valid_int else None, (
        float(text) if math.isfinite(float(text)) else None
    )


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


@pytest.mark.parametrize("copies", [1, MIN_ARRAY_COLUMNS])
def test_parses_numbers(spark, any_ansi_mode, copies):
    cases = NUMBER_CASES | dict.fromkeys(
        INVALID_NUMBERS + NON_FINITE_NUMBERS, (None, None)
    )
    actual = converted(
        spark, [[text] * 2 * copies for text in cases], [INT, DOUBLE] * copies
    )
    assert actual == [values * copies for values in cases.values()]


@pytest.mark.parametrize(
    "place, conversion", [(0, INT), (1, DOUBLE)], ids=["int", "double"]
)
def test_converts_columns_independently(spark, any_ansi_mode, place, conversion):
    rng = random.Random(1)
    alphabets = rng.choices(["019", "019.-", "019.-+e d\t"], k=3000)
    rows = [
        [
            "".join(rng.choices(alphabet, k=rng.choice([0, 1, 2, 3, 4, 11])))
            for _ in range(5)
        ]
        for alphabet in alphabets
    ]
    expected = [
        tuple(reference_parse_number(text)[place] for text in row) for row in rows
    ]
    assert converted(spark, rows, [conversion] * 5) == expected


def test_parses_dates(spark, any_ansi_mode):
    cases = DATE_CASES | dict.fromkeys(INVALID_DATES, (None, None, None))
    actual = converted(
        spark, [[text] * 3 for text in cases], [COMPACT_DATE, ISO_DATE, LOOSE_DATE]
    )
    assert actual == list(cases.values())


def test_timestamps_are_utc_regardless_of_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    naive_ts = datetime(2024, 8, 12, 6, 30, 0, 7)
    aware_ts = naive_ts.replace(hour=8, tzinfo=timezone(timedelta(hours=2)))
    actual = (
        spark.range(1)
        .select(timestamp_literal(naive_ts), timestamp_literal(aware_ts))
        .first()
    )
    assert tuple(actual) == (naive_ts, naive_ts)


@pytest.mark.parametrize("dates", [set(), {None}, {APRIL_1}, {APRIL_1, None}])
def test_date_in_predicate_matches_only_given_dates(spark, dates):
    df = create_local_dataframe(
        spark, [[APRIL_1], [date(2024, 4, 2)], [None]], "day date"
    )
    assert {
        row.day for row in df.filter(date_in_predicate("day", dates)).collect()
    } == dates
