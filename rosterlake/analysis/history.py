"""Point-in-time analysis of late-arriving data, restatements and provider attribute changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    lag,
    lead,
    struct,
    weekday,
)

from rosterlake.datasets import PROVIDERS, STAFFING
from rosterlake.functions.arithmetic import safe_divide
from rosterlake.operators.timeseries import as_of_join
from rosterlake.plans.gold import STAFFING_COLUMNS
from rosterlake.plans.silver import deduplicate_per_ingest_date, typed

TRACKED_COLUMNS = (
    "ownership_type",
    "affiliated_entity_id",
    "num_certified_beds",
    "qm_rating",
)


def find_restatements(raw_staffing: DataFrame) -> DataFrame:
    """Return each change to a provider day's resident count or RN hours, with the previous values.

    Rows are deduplicated by key and ingest date first, so each window partition has at most one
    row per ingest date.
    """
    versions = (
        deduplicate_per_ingest_date(raw_staffing, STAFFING, STAFFING_COLUMNS)
        .dropna(subset=STAFFING.key)
        .withColumnRenamed("hrs_registered_nurses", "rn_hrs")
    )
    ingest_window = Window.partitionBy(*STAFFING.key).orderBy("ingest_date")
    previous = lag(struct("ingest_date", "num_patients", "rn_hrs")).over(ingest_window)
    return (
        versions.withColumn("previous", previous)
        .filter("previous IS NOT NULL")
        .filter(
            "NOT (num_patients <=> previous.num_patients AND rn_hrs <=> previous.rn_hrs)"
        )
        .selectExpr(
            *STAFFING.key,
            "ingest_date",
            "previous.ingest_date AS previous_ingest_date",
            "num_patients",
            "previous.num_patients AS previous_num_patients",
            "rn_hrs",
            "previous.rn_hrs AS previous_rn_hrs",
        )
    )


def compute_arrival_lag(raw_staffing: DataFrame) -> DataFrame:
    """Count provider days by work week and first ingest date, with cumulative completeness."""
    first_arrivals = (
        typed(raw_staffing, STAFFING, [])
        .groupBy(*STAFFING.key)
        .agg(F.min("ingest_date").alias("ingest_date"))
        .dropna()
    )
    week_start = date_sub("work_date", weekday("work_date"))
    week_window = Window.partitionBy("work_week")
    cumulative_count = F.sum("arrived").over(week_window.orderBy("ingest_date"))
    return (
        first_arrivals.groupBy(week_start.alias("work_week"), "ingest_date")
        .agg(count("*").alias("arrived"))
        .select(
            "work_week",
            "ingest_date",
            datediff("ingest_date", "work_week").alias("lag_days"),
            "arrived",
            cumulative_count.alias("arrived_so_far"),
            safe_divide(cumulative_count, F.sum("arrived").over(week_window)).alias(
                "completeness"
            ),
        )
    )


def build_attribute_history(
    raw_providers: DataFrame, attributes: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history of each provider's ``attributes``, numbered by ``version``.

    ``valid_to`` is exclusive, and null for the current version.
    """
    snapshots = deduplicate_per_ingest_date(
        raw_providers, PROVIDERS, attributes
    ).dropna(subset="provider_id")
    provider_window = Window.partitionBy("provider_id")
    ingest_window = provider_window.orderBy("ingest_date")
    values = struct(*attributes)
    return (
        snapshots.withColumn(
            "changed", ~values.eqNullSafe(lag(values).over(ingest_window))
        )
        .withColumn("version", count_if("changed").over(ingest_window).cast("int"))
        .groupBy("provider_id", "version", *attributes)
        .agg(F.min("ingest_date").alias("valid_from"), count("*").alias("snapshots"))
        .withColumn(
            "valid_to", lead("valid_from").over(provider_window.orderBy("version"))
        )
        .select(
            "provider_id", "version", "valid_from", "valid_to", *attributes, "snapshots"
        )
    )


def compute_point_in_time_occupancy(
    staffing: DataFrame, raw_providers: DataFrame
) -> DataFrame:
    """Compute daily provider occupancy, with bed count and ownership type as of the work date."""
    provider_days = staffing.dropna(subset=STAFFING.key).select(
        *STAFFING.key, "num_patients"
    )
    snapshots = deduplicate_per_ingest_date(
        raw_providers, PROVIDERS, ["num_certified_beds", "ownership_type"]
    ).withColumnsRenamed(
        {"ingest_date": "snapshot_date", "num_certified_beds": "num_beds"}
    )
    joined = as_of_join(
        provider_days, snapshots, ["provider_id"], "work_date", "snapshot_date"
    )
    return joined.withColumn("occupancy_rate", safe_divide("num_patients", "num_beds"))


def compute_revision_impact(
    previous_days: DataFrame, current_days: DataFrame
) -> DataFrame:
    """Compare two provider-day snapshots by date, returning change counts and metrics for each."""
    snapshots = {"then": previous_days, "now": current_days}
    previous, current = (
        snapshot.select(
            "date",
            "provider_id",
            struct("num_patients", "rn_hrs", "num_beds").alias(label),
            col("occupancy_rate").alias(f"occupancy_{label}"),
        )
        for label, snapshot in snapshots.items()
    )
    return (
        previous.join(current, ["date", "provider_id"], "full")
        .groupBy("date")
        .agg(
            count_if(col("then").isNull()).alias("added"),
            count_if(col("now").isNull()).alias("dropped"),
            # Struct comparison treats null fields as equal. Both counts exclude unmatched rows.
            count_if(col("then") != col("now")).alias("changed"),
            count_if(col("then") == col("now")).alias("unchanged"),
            *(
                safe_divide(
                    F.sum(f"{label}.rn_hrs"), F.sum(f"{label}.num_patients")
                ).alias(f"hrs_per_res_{label}")
                for label in snapshots
            ),
            *(
                avg(f"occupancy_{label}").alias(f"occupancy_rate_{label}")
                for label in snapshots
            ),
        )
    )
