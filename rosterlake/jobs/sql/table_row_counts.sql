-- uses: clean_staffing_levels, clean_providers, clean_claims, dim_dates
SELECT 'bronze' AS layer, 'daily_staffing_raw' AS table_name, count(*) AS row_count
FROM daily_staffing_raw
UNION ALL SELECT 'bronze', 'providers_raw', count(*) FROM providers_raw
UNION ALL SELECT 'bronze', 'claims_raw', count(*) FROM claims_raw
UNION ALL SELECT 'silver', 'fct_staffing_levels', count(*) FROM clean_staffing_levels
UNION ALL SELECT 'silver', 'dim_providers', count(*) FROM clean_providers
UNION ALL SELECT 'silver', 'dim_claims', count(*) FROM clean_claims
UNION ALL SELECT 'silver', 'dim_dates', count(*) FROM dim_dates
