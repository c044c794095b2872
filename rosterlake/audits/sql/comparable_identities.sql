-- Senders and registered providers, with their id, name, city and state in comparable form.
-- uses: clean_providers
SELECT
    *,
    [
        nullif(translate(
            trim(part, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ), '') FOR part IN [provnum, provname, city, state]
    ] AS parts,
    nullif(ltrim(parts[1], '0'), '') AS bare_id
FROM (
    SELECT false AS registered, provnum, provname, city, state, count(*) AS row_count
    FROM daily_staffing_raw
    GROUP BY ALL
    UNION ALL
    SELECT true, provider_id, provider_name, provider_city, provider_state, 1
    FROM clean_providers
    WHERE provider_id IS NOT NULL
)
