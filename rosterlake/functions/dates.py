"""Literals and predicates for dates and timezone-naive UTC timestamps."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, as stored in the tables."""
    return as_utc(datetime.now(UTC))


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal in UTC; ``F.lit`` would use the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{as_utc(timestamp).isoformat()}'")


def date_in_predicate(column: str, dates: Collection[date | None]) -> str:
    """Build a SQL predicate that checks whether ``column`` is in ``dates``; None matches null.

    Unlike a join with the dates, it prunes partitions and Parquet row groups.
    """
    literals = ", ".join(
        f"DATE '{day.isoformat()}'" for day in sorted(filter(None, dates))
    )
    condition = f"`{column}` IN ({literals})" if literals else "false"
    return f"({condition} OR `{column}` IS NULL)" if None in dates else f"({condition})"
