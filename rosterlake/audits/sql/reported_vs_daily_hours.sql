-- uses: clean_staffing_levels, clean_providers
SELECT
    provider_id,
    count(hours) AS usable_days,
    sum(hours) / sum(num_patients) AS daily_rn_hrs_resday,
    reported_rn_hrs_resday,
    reported_rn_hrs_resday / nullif(daily_rn_hrs_resday, 0) AS reported_to_daily
FROM clean_providers
LEFT JOIN (
    SELECT
        provider_id,
        num_patients,
        hrs_registered_nurses + hrs_registered_nurses_onduty + hrs_registered_nurse_admins AS hours
    FROM clean_staffing_levels
    WHERE work_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
        AND num_patients > 0 AND hours IS NOT NULL
) USING (provider_id)
WHERE provider_id IS NOT NULL
GROUP BY provider_id, reported_rn_hrs_resday
