-- uses: agg_provider_metrics
SELECT *
FROM (
    SELECT
        *,
        unnest(['num_complaints', 'readmission_rate', 'rn_turnover', 'qm_rating']) AS outcome,
        unnest([num_complaints, readmission_rate, rn_turnover, qm_rating]) AS outcome_value
    FROM agg_provider_metrics
)
WHERE avg_hrs_per_res IS NOT NULL AND outcome_value IS NOT NULL
