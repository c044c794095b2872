-- uses: comparable_identities
SELECT
    provnum, provname, city, state, row_count,
    CASE WHEN len(by_id) = 1 THEN 'id' WHEN len(by_name) = 1 THEN 'name' ELSE 'none' END AS method,
    CASE method WHEN 'id' THEN by_id[1] WHEN 'name' THEN by_name[1] END AS matched_provider_id
FROM (
    SELECT
        *,
        (
            SELECT list(provnum) FROM comparable_identities known
            WHERE known.registered AND known.bare_id = sender.bare_id
        ) AS by_id,
        (
            SELECT list(provnum) FROM comparable_identities known
            WHERE known.registered AND known.parts[2] = sender.parts[2]
                AND known.parts[3] = sender.parts[3] AND known.parts[4] = sender.parts[4]
        ) AS by_name
    FROM comparable_identities sender
    WHERE NOT registered AND NOT EXISTS (
        FROM comparable_identities known WHERE known.registered AND known.provnum = sender.provnum
    )
)
