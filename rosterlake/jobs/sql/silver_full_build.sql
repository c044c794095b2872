-- uses: clean_staffing_levels, clean_providers, clean_claims, dim_dates
SELECT
    table_name,
    ingest_date,
    count(*) AS row_count,
    count(DISTINCT provider_id) AS provider_count,
    sum(amount) AS control_total
FROM (
    SELECT 'fct_staffing_levels', ingest_date, provider_id, hrs_registered_nurses
    FROM clean_staffing_levels
    UNION ALL
    SELECT 'dim_providers', ingest_date, provider_id, num_certified_beds FROM clean_providers
    UNION ALL
    SELECT 'dim_claims', ingest_date, provider_id, observed_score FROM clean_claims
    UNION ALL
    SELECT 'dim_dates', NULL, NULL, date_key FROM dim_dates
) silver(table_name, ingest_date, provider_id, amount)
GROUP BY table_name, ingest_date
