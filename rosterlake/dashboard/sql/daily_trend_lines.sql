-- uses: agg_daily_metrics
SELECT
    *,
    min(value) OVER line - 0.2 * (max(value) OVER line - min(value) OVER line) AS axis_min,
    max(value) OVER line + 0.2 * (max(value) OVER line - min(value) OVER line) AS axis_max
FROM (
    SELECT 'occupancy_rate' AS metric, date, occupancy_rate AS value, occ_7d AS rolling_value
    FROM agg_daily_metrics
    UNION ALL
    SELECT 'hrs_per_res', date, hrs_per_res, hpr_7d FROM agg_daily_metrics
)
WINDOW line AS (PARTITION BY metric)
