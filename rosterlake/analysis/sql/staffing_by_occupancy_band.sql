-- uses: daily_provider_metrics
SELECT
    ownership_type,
    least(10 * num_patients::BIGINT // num_beds, 10)::INTEGER AS band,
    count(*) AS provider_days,
    count(DISTINCT provider_id) AS providers,
    sum(num_patients)::BIGINT AS resident_days,
    sum(rn_hrs) AS rn_hours,
    sum(rn_hrs) / sum(num_patients) AS hrs_per_res
FROM daily_provider_metrics
WHERE num_patients > 0 AND num_beds > 0 AND rn_hrs IS NOT NULL
GROUP BY ownership_type, band
