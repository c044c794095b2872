"""Gold layer: one row per provider and day, plus aggregates by date, provider and state.

Each metric is defined once as a SQL expression, shared by the DataFrame functions and the catalog
views. The aggregates intentionally average differently: hours per resident is a ratio of sums when
grouped by date, but an unweighted mean of the daily ratios when grouped by provider or state.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, grouping_id, trunc

from rosterlake.datasets import CLAIMS, PROVIDERS
from rosterlake.operators.timeseries import trailing_window_sql
from rosterlake.plans.silver import clean, clean_staffing_in_period
from rosterlake.sources.dates import DEFAULT_PERIOD, Period, dim_dates
from rosterlake.storage import materialize

# The claims measure whose observed score is the readmission rate, in percent.
READMISSION_MEASURE = 521

# Non-key silver columns needed to build a provider-day row.
STAFFING_COLUMNS = ("num_patients", "hrs_registered_nurses")
CALENDAR_COLUMNS = ("day_of_week", "day_of_week_name", "is_weekday")
PROVIDER_COLUMNS = (
    "provider_name",
    "provider_state",
    "ownership_type",
    "num_certified_beds",
    "substantiated_complaints",
    "rn_turnover",
    "qm_rating",
)

PROVIDER_DAY = (
    "date",
    "provider_id",
    "provider_name",
    "num_patients",
    "hrs_registered_nurses AS rn_hrs",
    "try_divide(hrs_registered_nurses, num_patients) AS hrs_per_res",
    "try_divide(num_patients, num_certified_beds) AS occupancy_rate",
    "num_certified_beds AS num_beds",
    "observed_score AS readmission_rate",
    "substantiated_complaints AS num_complaints",
    "rn_turnover",
    "qm_rating",
    "provider_state AS state",
    "ownership_type",
    *CALENDAR_COLUMNS,
)
PROVIDER_DAY_COLUMNS = [column.split()[-1] for column in PROVIDER_DAY]


@dataclass(frozen=True)
class AggregationSpec:
    """Grouping keys and named measures for an aggregation of provider-day rows."""

    keys: tuple[str, ...]
    measures: Mapping[str, str]

    def of(self, provider_days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Apply the aggregation; ``by`` adds grouping columns to aggregate many subsets at once."""
        return provider_days.groupBy(*by, *self.keys).agg(*map(expr, self.columns))

    def sql(self, provider_days: str) -> str:
        """Return the equivalent SQL query over the named table."""
        keys = ", ".join(self.keys)
        return f"SELECT {keys}, {', '.join(self.columns)} FROM {provider_days} GROUP BY {keys}"

    @property
    def columns(self) -> list[str]:
        return [f"{measure} AS {name}" for name, measure in self.measures.items()]

    def partial_measures(self) -> dict[str, str]:
        """Return the partial aggregates for ``folded``. Supports only plain avg, sum and max."""
        return {
            f"{partial_func}_{column}": f"{partial_func}({column})"
            for agg_func, column in self._calls().values()
            for partial_func in (("sum", "count") if agg_func == "avg" else (agg_func,))
        }

    def folded(self, partial_aggregates: DataFrame) -> DataFrame:
        """Roll up ``partial_measures`` computed at any finer grain into the final aggregates."""
        avg_template = "try_divide(sum(sum_{1}), sum(count_{1}))"
        default_template = "{0}({0}_{1})"
        measures = {
            name: (avg_template if call[0] == "avg" else default_template).format(*call)
            for name, call in self._calls().items()
        }
        return AggregationSpec(self.keys, measures).of(partial_aggregates)

    def _calls(self) -> dict[str, list[str]]:
        return {
            name: sql.removesuffix(")").split("(")
            for name, sql in self.measures.items()
        }


BY_DATE = AggregationSpec(
    ("date", *CALENDAR_COLUMNS),
    {
        "num_patients": "sum(num_patients)",
        "occupancy_rate": "avg(occupancy_rate)",
        "rn_hours": "sum(rn_hrs)",
        "hrs_per_res": "try_divide(sum(rn_hrs), sum(num_patients))",
    },
)
BY_PROVIDER = AggregationSpec(
    ("provider_id", "provider_name", "state", "ownership_type"),
    {
        "avg_num_patients": "avg(num_patients)",
        "total_rn_hours": "sum(rn_hrs)",
        "avg_hrs_per_res": "avg(hrs_per_res)",
        "avg_occupancy_rate": "avg(occupancy_rate)",
        "num_beds": "max(num_beds)",
        "readmission_rate": "max(readmission_rate)",
        "num_complaints": "max(num_complaints)",
        "rn_turnover": "max(rn_turnover)",
        "qm_rating": "max(qm_rating)",
    },
)
BY_STATE = AggregationSpec(
    ("state",),
    {
        "avg_num_patients": "avg(num_patients)",
        "total_rn_hours": "sum(rn_hrs)",
        "total_beds": "sum(num_beds)",
        "avg_hrs_per_res": "avg(hrs_per_res)",
        "avg_occupancy_rate": "avg(occupancy_rate)",
        "qm_rating": "avg(qm_rating)",
        "num_complaints": "avg(num_complaints)",
        "rn_turnover": "avg(rn_turnover)",
    },
)
BY_PROVIDER_AND_MONTH = AggregationSpec(
    (*BY_PROVIDER.keys, "month"),
    BY_PROVIDER.partial_measures() | BY_STATE.partial_measures(),
)
BY_STATE_AND_DATE = AggregationSpec(
    ("state", "date"),
    {"providers": "count(*)"}
    | {
        name: BY_DATE.measures[name]
        for name in ("num_patients", "rn_hours", "occupancy_rate", "hrs_per_res")
    },
)


def daily_provider_metrics(
    staffing: DataFrame, providers: DataFrame, claims: DataFrame, dates: DataFrame
) -> DataFrame:
    """Join silver tables into provider-day rows with attributes, hours per resident and occupancy.

    The inner joins drop rows with an unregistered provider, no readmission measure, or a date
    outside the calendar. Only the date dimension is explicitly broadcast, since it has one row per
    day; the other dimensions grow with the data and are left to Spark's broadcast threshold.
    """
    readmissions = claims.filter(f"measure_code = {READMISSION_MEASURE}")
    return (
        staffing.selectExpr("provider_id", "work_date AS date", *STAFFING_COLUMNS)
        .join(broadcast(dates.selectExpr("date", *CALENDAR_COLUMNS)), "date")
        .join(providers.selectExpr("provider_id", *PROVIDER_COLUMNS), "provider_id")
        .join(readmissions.selectExpr("provider_id", "observed_score"), "provider_id")
        .selectExpr(*PROVIDER_DAY)
    )


def daily_provider_metrics_sql(
    staffing: str, providers: str, claims: str, dates: str
) -> str:
    """Return the SQL equivalent of ``daily_provider_metrics`` over the named tables."""
    return f"""
        SELECT {", ".join(PROVIDER_DAY)}
        FROM (SELECT provider_id, work_date AS date, {", ".join(STAFFING_COLUMNS)} FROM {staffing})
        JOIN {dates} USING (date)
        JOIN {providers} USING (provider_id)
        JOIN (SELECT provider_id, measure_code, observed_score FROM {claims}) USING (provider_id)
        WHERE measure_code = {READMISSION_MEASURE}
    """


def build_provider_days_from_bronze(
    staffing: DataFrame,
    providers: DataFrame,
    claims: DataFrame,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Build ``daily_provider_metrics`` directly from bronze, cleaning only the required data."""
    return daily_provider_metrics(
        clean_staffing_in_period(staffing, period, STAFFING_COLUMNS),
        clean(providers, PROVIDERS, PROVIDER_COLUMNS),
        clean(claims, CLAIMS, ["observed_score"]),
        dim_dates(staffing.sparkSession, period),
    )


def provider_month_sums(provider_days: DataFrame) -> DataFrame:
    """Compute partial aggregates by provider and month start for provider and state rollups."""
    return BY_PROVIDER_AND_MONTH.of(
        provider_days.withColumn("month", trunc("date", "month"))
    )


def rolling_averages_sql(by: Sequence[str] = ()) -> list[str]:
    """Return SQL for seven-row rolling averages of occupancy and hours per resident, by date."""
    window = trailing_window_sql("date", by)
    return [
        f"avg(occupancy_rate) OVER {window} AS occ_7d",
        f"avg(hrs_per_res) OVER {window} AS hpr_7d",
    ]


def agg_daily_metrics(provider_days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate metrics by date and add seven-row rolling averages.

    The window is applied after aggregation, so it processes only one row per calendar day.
    """
    return BY_DATE.of(provider_days, by).selectExpr("*", *rolling_averages_sql(by))


def agg_daily_metrics_sql(provider_days: str) -> str:
    """Return the SQL equivalent of ``agg_daily_metrics`` over the named table."""
    return f"SELECT *, {', '.join(rolling_averages_sql())} FROM ({BY_DATE.sql(provider_days)})"


def agg_provider_metrics(provider_days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate staffing, occupancy and quality metrics by provider."""
    return BY_PROVIDER.of(provider_days, by)


def agg_state_metrics(provider_days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate by state. ``total_beds`` sums over provider-day rows, so it counts bed days."""
    return BY_STATE.of(provider_days, by)


class GoldAggregates(NamedTuple):
    """Results of ``agg_daily_metrics``, ``agg_provider_metrics`` and ``agg_state_metrics``."""

    daily: DataFrame
    providers: DataFrame
    states: DataFrame


def build_aggregates(provider_days: DataFrame) -> GoldAggregates:
    """Compute the daily, provider and state aggregates in a single pass."""
    daily, providers, states = _aggregate_grouping_sets(
        provider_days, (BY_DATE, BY_PROVIDER, BY_STATE)
    )
    return GoldAggregates(
        daily.selectExpr("*", *rolling_averages_sql()), providers, states
    )


def _aggregate_grouping_sets(
    provider_days: DataFrame, specs: Sequence[AggregationSpec]
) -> list[DataFrame]:
    """Materialize the specs as grouping sets of one aggregation. Their first keys must differ."""
    keys = list(dict.fromkeys(key for spec in specs for key in spec.keys))
    measures = (
        expr(f"struct({', '.join(spec.columns)}) AS by_{spec.keys[0]}")
        for spec in specs
    )
    grouped = provider_days.groupingSets([list(spec.keys) for spec in specs], *keys)
    aggregated = materialize(grouped.agg(grouping_id().alias("level"), *measures))

    def get_grouping_id(spec: AggregationSpec) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in spec.keys
        )

    return [
        aggregated.filter(f"level = {get_grouping_id(spec)}").select(
            *spec.keys, f"by_{spec.keys[0]}.*"
        )
        for spec in specs
    ]
