-- uses: daily_provider_metrics
SELECT
    state,
    qm_rating,
    count(DISTINCT provider_id) AS providers,
    count(*) AS provider_days,
    sum(rn_hrs) AS rn_hours,
    avg(hrs_per_res) AS avg_hrs_per_res
FROM daily_provider_metrics
WHERE date BETWEEN DATE '2024-05-01' AND DATE '2024-06-30'
    AND ownership_type = 'Non profit - Residents'' trust'
GROUP BY state, qm_rating
