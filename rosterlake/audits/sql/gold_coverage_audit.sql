-- uses: clean_staffing_levels, clean_providers, clean_claims
SELECT
    CASE
        WHEN provider_id IS NULL OR work_date IS NULL THEN 'null_key'
        WHEN NOT EXISTS (FROM clean_providers p WHERE p.provider_id = days.provider_id)
            THEN 'no_provider'
        WHEN NOT EXISTS (
            FROM clean_claims c WHERE c.provider_id = days.provider_id AND measure_code = 521
        ) THEN 'no_claim'
        WHEN work_date NOT BETWEEN DATE '2024-04-01' AND DATE '2024-06-30' THEN 'outside_calendar'
        ELSE 'kept'
    END AS outcome,
    provider_state,
    count(*) AS row_count,
    count(DISTINCT provider_id) AS providers,
    sum(hrs_registered_nurses) AS rn_hours
FROM clean_staffing_levels days
GROUP BY outcome, provider_state
