-- uses: agg_provider_metrics
SELECT
    provider_id, provider_name, avg_hrs_per_res, avg_num_patients,
    row_number() OVER (ORDER BY avg_hrs_per_res, provider_id)::INTEGER AS position
FROM agg_provider_metrics
WHERE avg_hrs_per_res <> 0
QUALIFY position <= 10
