"""Conversions from raw strings to typed values.

Malformed input becomes null and never raises, regardless of the session's ANSI mode or time zone.
Each conversion validates the format before casting, because Spark's casts accept values that are
invalid in the source data (``7d``, ``NaN``, ``0x1p3``) and rely on slow exceptions when they fail.

The conversions are SQL templates so that a table of a hundred columns is cast by ``selectExpr``;
building the same plan from ``Column`` objects takes seconds of JVM calls.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Conversion:
    """A target type and the SQL template that converts ``$text`` to it.

    Numeric conversions also have a fast-path regex, ``plain``. If the concatenated input strings
    match it, they can be cast directly without per-column validation.
    """

    sql_type: str
    template: str
    plain: str | None = None

    def sql(self, column: str) -> str:
        """Return the SQL expression that converts the named string column."""
        return self.template.replace("$text", f"`{column}`")

    def array_sql(self, columns: Sequence[str]) -> str:
        """Return the SQL expression that converts several columns into one numeric array.

        Most rows need one regex match instead of one per column. The generated code also
        stays small: two dozen separate conversions exceed the JVM's method size limit for JIT
        compilation, and then run three times slower.
        """
        column_list = ", ".join(f"`{column}`" for column in columns)
        return f"""if(concat_ws('', {column_list}) RLIKE r'{self.plain}',
            try_cast(array({column_list}) AS ARRAY<{self.sql_type}>),
            transform(array({column_list}), text -> {self.sql("text")}))"""


TEXT = Conversion("string", "$text")

# Truncate the string rather than a double, so that 0.99999999999999999999 becomes 0, not 1.
INT = Conversion(
    "int",
    r"""CASE WHEN $text RLIKE r'^\s*+[+-]?+\d++\.?+\d*+\s*+\z'
             THEN try_cast(substring_index($text, '.', 1) AS INT)
             WHEN $text RLIKE r'^\s*+[+-]?+\.\d++\s*+\z' THEN 0 END""",
    plain=r"^\d*+\z",
)

DOUBLE = Conversion(
    "double",
    r"""CASE WHEN $text RLIKE r'^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?\s*+\z'
              AND abs(CAST($text AS DOUBLE)) < double('Infinity')
             THEN CAST($text AS DOUBLE) END""",
    # A number of up to 300 digits cannot overflow a double.
    plain=r"^[-.0-9]{0,300}+\z",
)

# Exactly yyyy-MM-dd.
ISO_DATE = Conversion(
    "date",
    r"CASE WHEN $text RLIKE r'^(?!0000)\d{4}-\d\d-\d\d\z' THEN try_cast($text AS DATE) END",
)

# Exactly yyyyMMdd.
COMPACT_DATE = Conversion(
    "date",
    r"""CASE WHEN $text RLIKE r'^(?!0000)\d{8}\z'
             THEN try_cast(
                 concat_ws('-', substr($text, 1, 4), substr($text, 5, 2), substr($text, 7, 2))
                 AS DATE) END""",
)

# A year, a year and month, or a full date that may be unpadded or followed by a time of day.
LOOSE_DATE = Conversion(
    "date",
    r"CASE WHEN $text RLIKE r'^\s*+(?!0000)\d{4}(?:-|\s*+\z)' THEN try_cast($text AS DATE) END",
)
