-- uses: clean_staffing_levels, clean_providers
SELECT provider_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS gap_days
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY provider_id ORDER BY day))::INTEGER AS run
    FROM (
        SELECT provider_id, DATE '2024-04-01' + unnest(range(91))::INTEGER AS day
        FROM clean_providers
        WHERE provider_id IS NOT NULL
        EXCEPT
        SELECT provider_id, work_date FROM clean_staffing_levels
    )
)
GROUP BY provider_id, run
