-- uses: provider_outcomes
SELECT outcome, provider_id, avg_hrs_per_res, outcome_value, avg_num_patients
FROM provider_outcomes
WHERE outcome <> 'qm_rating'
