-- uses: clean_staffing_levels, clean_providers, clean_claims, dim_dates
SELECT
    date,
    provider_id,
    register.provider_name,
    num_patients,
    hrs_registered_nurses AS rn_hrs,
    hrs_registered_nurses / nullif(num_patients, 0) AS hrs_per_res,
    num_patients / nullif(num_certified_beds, 0) AS occupancy_rate,
    num_certified_beds AS num_beds,
    observed_score AS readmission_rate,
    substantiated_complaints AS num_complaints,
    rn_turnover,
    qm_rating,
    register.provider_state AS state,
    ownership_type,
    day_of_week,
    day_of_week_name,
    is_weekday
FROM clean_staffing_levels
JOIN dim_dates ON date = work_date
JOIN clean_providers register USING (provider_id)
JOIN clean_claims USING (provider_id)
WHERE measure_code = 521
