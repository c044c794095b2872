WITH RECURSIVE
links AS (
    SELECT DISTINCT provider_id, kind || nullif(translate(
        trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), '') AS link
    FROM (
        SELECT
            cms_certification_number_ccn AS provider_id,
            unnest(['chain ', 'owner ']) AS kind,
            unnest([affiliated_entity_id, legal_business_name]) AS value
        FROM providers_raw
        WHERE regexp_matches(cms_certification_number_ccn, '[0-9]')
    )
),
stars AS (
    SELECT provider_id, min(provider_id) OVER (PARTITION BY link) AS hub
    FROM links
    WHERE link IS NOT NULL
),
neighbours(a, b) AS (SELECT provider_id, hub FROM stars UNION SELECT hub, provider_id FROM stars),
reach(provider_id, other) AS (
    SELECT provider_id, provider_id FROM links
    UNION
    SELECT provider_id, b FROM reach JOIN neighbours ON a = other
)
SELECT provider_id, min(other) AS group_id, count(*) AS group_size
FROM reach
GROUP BY provider_id
