"""DuckDB reference query for the impact of late-arriving data on the daily report."""

from rosterlake.crosscheck import build_reference_sql
from rosterlake.plans.silver_sql import filtered_history_sql

REVISION_IMPACT_SQL = f"""
WITH
earlier AS ({build_reference_sql("daily_provider_metrics", filtered_history_sql("ingest_date <= '2024-06-03'"))}),
later AS ({build_reference_sql("daily_provider_metrics")})
SELECT
    date,
    count(*) - count(earlier.date) AS added,
    count(*) - count(later.date) AS dropped,
    count(*) FILTER (earlier.date = later.date AND (
        earlier.num_patients IS DISTINCT FROM later.num_patients
        OR earlier.rn_hrs IS DISTINCT FROM later.rn_hrs
        OR earlier.num_beds IS DISTINCT FROM later.num_beds
    )) AS changed,
    count(*) - added - dropped - changed AS unchanged,
    sum(earlier.rn_hrs) / nullif(sum(earlier.num_patients), 0) AS hrs_per_res_then,
    sum(later.rn_hrs) / nullif(sum(later.num_patients), 0) AS hrs_per_res_now,
    avg(earlier.occupancy_rate) AS occupancy_rate_then,
    avg(later.occupancy_rate) AS occupancy_rate_now
FROM earlier
FULL JOIN later USING (date, provider_id)
GROUP BY date
"""
