-- uses: daily_provider_metrics
SELECT
    provider_id,
    state,
    count(*) FILTER (is_weekday) AS weekday_days,
    count(*) FILTER (NOT is_weekday) AS weekend_days,
    sum(rn_hrs) FILTER (is_weekday) / sum(num_patients) FILTER (is_weekday) AS weekday_hrs_per_res,
    sum(rn_hrs) FILTER (NOT is_weekday)
        / sum(num_patients) FILTER (NOT is_weekday) AS weekend_hrs_per_res,
    weekend_hrs_per_res / nullif(weekday_hrs_per_res, 0) AS weekend_ratio
FROM daily_provider_metrics
WHERE num_patients > 0 AND rn_hrs IS NOT NULL
GROUP BY provider_id, state
