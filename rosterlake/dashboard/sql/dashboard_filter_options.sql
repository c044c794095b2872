-- uses: daily_provider_metrics
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY value) AS position, value
FROM (
    SELECT 'min_date' AS kind, min(date)::VARCHAR AS value FROM daily_provider_metrics
    UNION SELECT 'max_date', max(date)::VARCHAR FROM daily_provider_metrics
    UNION SELECT 'state', state FROM daily_provider_metrics WHERE state IS NOT NULL
    UNION SELECT 'provider', provider_id FROM daily_provider_metrics
)
