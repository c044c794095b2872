-- uses: daily_provider_metrics, agg_daily_metrics, agg_provider_metrics, agg_state_metrics
SELECT
    'daily_provider_metrics' AS table_name,
    count(*) AS row_count,
    sum(rn_hrs) AS rn_hours,
    avg(hrs_per_res) AS mean_hrs_per_res,
    avg(occupancy_rate) AS mean_occupancy_rate
FROM daily_provider_metrics
UNION ALL
SELECT 'agg_daily_metrics', count(*), sum(rn_hours), avg(hrs_per_res), avg(occupancy_rate)
FROM agg_daily_metrics
UNION ALL
SELECT 'agg_provider_metrics', count(*), sum(total_rn_hours), avg(avg_hrs_per_res),
    avg(avg_occupancy_rate)
FROM agg_provider_metrics
UNION ALL
SELECT 'agg_state_metrics', count(*), sum(total_rn_hours), avg(avg_hrs_per_res),
    avg(avg_occupancy_rate)
FROM agg_state_metrics
