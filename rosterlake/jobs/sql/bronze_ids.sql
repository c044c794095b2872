-- The table, ingest date and provider id of every bronze row.
SELECT 'daily_staffing_raw' AS table_name, ingest_date, loaded_at, provnum AS provider_id
FROM daily_staffing_raw
UNION ALL
SELECT 'providers_raw', ingest_date, loaded_at, cms_certification_number_ccn FROM providers_raw
UNION ALL
SELECT 'claims_raw', ingest_date, loaded_at, cms_certification_number_ccn FROM claims_raw
