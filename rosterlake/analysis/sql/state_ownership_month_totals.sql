-- uses: daily_provider_metrics
SELECT
    grouping(state, ownership_type, month)::INTEGER AS level,
    state, ownership_type, month,
    count(DISTINCT provider_id) AS providers,
    count(*) AS provider_days,
    sum(num_patients)::BIGINT AS resident_days,
    sum(rn_hrs) AS rn_hours,
    sum(rn_hrs) / nullif(sum(num_patients), 0) AS hrs_per_res,
    avg(occupancy_rate) AS avg_occupancy_rate
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM daily_provider_metrics)
GROUP BY CUBE (state, ownership_type, month)
HAVING count(*) > 0
