-- uses: daily_provider_metrics
SELECT
    date,
    count(*) AS row_count,
    count(DISTINCT state) AS state_count,
    sum(num_patients)::BIGINT AS num_patients,
    sum(rn_hrs) AS rn_hours
FROM daily_provider_metrics
GROUP BY date
