"""The reporting period and its date dimension."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"period ends on {self.end}, before its start on {self.start}"
            )

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def last(self, days: int) -> Period:
        """Return a period of ``days`` days ending on this period's end date."""
        return Period(self.end - timedelta(days - 1), self.end)


# The quarter that the reports cover unless another period is configured.
DEFAULT_PERIOD = Period(date(2024, 4, 1), date(2024, 6, 30))


def date_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Generate one ``date`` row for each day of the period."""
    offsets = spark.range(0, period.days, numPartitions=1)
    return offsets.selectExpr(f"date_add(DATE '{period.start}', int(id)) AS date")


def dim_dates(spark: SparkSession, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Build the date dimension with ISO week numbers, Monday as day 0 and English names."""
    return date_spine(spark, period).selectExpr(
        "date",
        "year(date) * 10000 + month(date) * 100 + day(date) AS date_key",
        "year(date) AS year",
        "concat('Q', quarter(date)) AS cy_quarter",
        "month(date) AS month",
        "monthname(date) AS month_name",
        "day(date) AS day",
        "weekofyear(date) AS week_of_year",
        "weekday(date) AS day_of_week",
        "dayname(date) AS day_of_week_name",
        "weekday(date) < 5 AS is_weekday",
    )
