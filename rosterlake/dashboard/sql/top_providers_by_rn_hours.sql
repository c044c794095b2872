-- uses: agg_provider_metrics
SELECT
    provider_id, provider_name, total_rn_hours, avg_num_patients,
    row_number() OVER (ORDER BY total_rn_hours DESC, provider_id)::INTEGER AS position
FROM agg_provider_metrics
WHERE total_rn_hours <> 0
QUALIFY position <= 10
