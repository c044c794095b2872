-- uses: provider_outcomes
SELECT outcome, scope, state, n, fit[1] AS correlation, fit[2] AS slope, fit[3] AS intercept
FROM (
    SELECT
        outcome, scope, state,
        count(*) AS n,
        CASE WHEN count(*) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
            THEN [corr(y, x), regr_slope(y, x), regr_intercept(y, x)] END AS fit
    FROM (
        SELECT outcome, 'state' AS scope, state, avg_hrs_per_res AS x, outcome_value AS y
        FROM provider_outcomes
        WHERE state IS NOT NULL
        UNION ALL
        SELECT outcome, 'all', NULL, avg_hrs_per_res, outcome_value FROM provider_outcomes
    )
    GROUP BY outcome, scope, state
)
