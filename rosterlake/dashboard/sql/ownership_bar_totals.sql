-- uses: agg_provider_metrics
SELECT
    ownership_type,
    count(*) AS providers,
    sum(avg_hrs_per_res) AS total_hrs_per_res,
    row_number() OVER (ORDER BY sum(avg_hrs_per_res) DESC, ownership_type)::INTEGER AS position
FROM agg_provider_metrics
WHERE ownership_type IS NOT NULL AND avg_hrs_per_res IS NOT NULL
GROUP BY ownership_type
