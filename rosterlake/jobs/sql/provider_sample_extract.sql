-- uses: bronze_ids
SELECT
    table_name,
    ingest_date,
    count(*) AS source_rows,
    count(*) FILTER (sampled) AS sampled_rows,
    count(DISTINCT provider_id) FILTER (sampled) AS sampled_providers
FROM (SELECT *, ('0x' || md5(provider_id)[:8])::BIGINT % 10000 < 500 AS sampled FROM bronze_ids)
GROUP BY table_name, ingest_date
