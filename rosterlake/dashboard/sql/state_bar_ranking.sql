-- uses: agg_state_metrics
SELECT
    state,
    avg_hrs_per_res,
    row_number() OVER (ORDER BY avg_hrs_per_res DESC, state)::INTEGER AS position
FROM agg_state_metrics
WHERE state IS NOT NULL AND avg_hrs_per_res IS NOT NULL
