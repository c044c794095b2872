"""Normalization of ids, names and CSV headers, and SQL quoting."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
    trim,
    when,
)

MAX_COLUMN_NAME_LENGTH = 40
# Substring replacements applied, in this order, to column names over the maximum length.
COLUMN_NAME_ABBREVIATIONS = {
    "hours_per_resident_per_day": "hrs_resday",
    "number_of_": "",
    "staffing_": "",
    "health_": "",
    "on_the_": "",
    "most_recent_": "",
    "in_last_": "",
    "automatic_": "",
    "_the_nursing_home": "",
    "_inspections": "",
    "_to_provide_medicare_and_medicaid_services": "",
}

# Matches one CSV field and its trailing comma: quoted (with inner quotes doubled) or unquoted.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def sql_name(name: str) -> str:
    """Quote and escape a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def match_key(text: Column | str, leading: str = "") -> Column:
    """Trim spaces, uppercase ASCII and strip ``leading`` characters; return null if empty."""
    upper = translate(trim(text), string.ascii_lowercase, string.ascii_uppercase)
    return nullif(ltrim(upper, lit(leading)) if leading else upper, lit(""))


def csv_field_count(record: Column) -> Column:
    """Count the fields in one CSV record."""
    return regexp_count(concat(record, lit(",")), lit(_CSV_FIELD_PATTERN))


def parse_header_names(header: Column) -> Column:
    """Parse a CSV header line into an array of bronze column names."""
    fields = regexp_extract_all(concat(header, lit(",")), lit(_CSV_FIELD_PATTERN))
    return transform(transform(fields, _to_snake_case), _abbreviate_column_name)


def _to_snake_case(title: Column) -> Column:
    return btrim(regexp_replace(lower(title), "[^a-z0-9]+", "_"), lit("_"))


def _abbreviate_column_name(name: Column) -> Column:
    abbreviated = name
    for substring, replacement in COLUMN_NAME_ABBREVIATIONS.items():
        abbreviated = replace(abbreviated, lit(substring), lit(replacement))
    return when(length(name) > MAX_COLUMN_NAME_LENGTH, abbreviated).otherwise(name)
