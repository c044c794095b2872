-- uses: daily_trend_lines, agg_provider_metrics
SELECT metric, strftime(date, '%a') AS box, value FROM daily_trend_lines WHERE value IS NOT NULL
UNION ALL
SELECT 'capped_hrs_per_res', qm_rating::VARCHAR, least(avg_hrs_per_res, 1.3)
FROM agg_provider_metrics
WHERE qm_rating IS NOT NULL AND avg_hrs_per_res IS NOT NULL
