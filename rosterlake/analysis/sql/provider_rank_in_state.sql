-- uses: agg_provider_metrics
SELECT
    provider_id,
    state,
    avg_hrs_per_res,
    count(*) OVER (PARTITION BY state) AS peers,
    rank() OVER (PARTITION BY state ORDER BY round(avg_hrs_per_res, 9) DESC) AS state_rank,
    median(avg_hrs_per_res) OVER (PARTITION BY state) AS state_median,
    avg_hrs_per_res / nullif(state_median, 0) AS ratio_to_median
FROM agg_provider_metrics
WHERE avg_hrs_per_res IS NOT NULL
