-- uses: agg_provider_metrics, clean_claims
SELECT
    quintile::INTEGER AS quintile,
    measure_code,
    count(*) AS providers,
    avg(avg_hrs_per_res) AS avg_hrs_per_res,
    avg(observed_score) AS avg_observed_score,
    avg(adjusted_score) AS avg_adjusted_score,
    sum(observed_score) FILTER (expected_score IS NOT NULL)
        / nullif(sum(expected_score) FILTER (observed_score IS NOT NULL), 0) AS observed_to_expected
FROM (
    SELECT
        provider_id,
        avg_hrs_per_res,
        1 + 5 * (row_number() OVER (ORDER BY round(avg_hrs_per_res, 9), provider_id) - 1)
            // count(*) OVER () AS quintile
    FROM agg_provider_metrics
    WHERE avg_hrs_per_res IS NOT NULL
)
JOIN clean_claims USING (provider_id)
WHERE measure_code IS NOT NULL
GROUP BY quintile, measure_code
