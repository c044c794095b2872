-- uses: provider_snapshots
SELECT
    provider_id,
    (row_number() OVER periods)::INTEGER AS version,
    min(ingest_date) AS valid_from,
    lead(min(ingest_date)) OVER periods AS valid_to,
    ownership_type, affiliated_entity_id, num_certified_beds, qm_rating,
    count(*) AS snapshots
FROM (
    SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY ingest_date) - row_number() OVER (
        PARTITION BY
            provider_id, ownership_type, affiliated_entity_id, num_certified_beds, qm_rating
        ORDER BY ingest_date
    ) AS run
    FROM provider_snapshots
    WHERE provider_id IS NOT NULL
)
GROUP BY provider_id, run, ownership_type, affiliated_entity_id, num_certified_beds, qm_rating
WINDOW periods AS (PARTITION BY provider_id ORDER BY min(ingest_date))
