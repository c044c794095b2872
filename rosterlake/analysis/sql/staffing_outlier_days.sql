-- uses: daily_provider_metrics
SELECT
    provider_id, date, is_weekday, hrs_per_res,
    q[1] AS q1,
    q[2] AS q3,
    CASE WHEN hrs_per_res < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
        WHEN hrs_per_res > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS direction
FROM daily_provider_metrics
JOIN (
    SELECT provider_id, is_weekday, [
        sorted[floor(h)::INT] + (h - floor(h)) * (sorted[ceil(h)::INT] - sorted[floor(h)::INT])
        FOR h IN [least(greatest(n * p + 0.5, 1), n) FOR p IN [0.25, 0.75]]
    ] AS q
    FROM (
        SELECT provider_id, is_weekday, count(*) AS n, list_sort(list(hrs_per_res)) AS sorted
        FROM daily_provider_metrics
        WHERE hrs_per_res IS NOT NULL
        GROUP BY provider_id, is_weekday
    )
) USING (provider_id, is_weekday)
WHERE direction IS NOT NULL
