-- uses: role_hours
SELECT
    provider_id,
    standard,
    count(*) AS days,
    count(*) FILTER (needed - worked > 1e-6) AS days_below,
    coalesce(sum(needed - worked) FILTER (needed - worked > 1e-6), 0) AS shortfall_hours,
    sum(worked) / sum(num_patients) AS hrs_per_res
FROM (
    SELECT
        provider_id, standard, num_patients,
        minimum::DOUBLE * num_patients AS needed,
        sum(total_hours) AS worked
    FROM role_hours
    JOIN (
        VALUES
            ('rn', 0.55, ['rndon', 'rnadmin', 'rn']),
            ('aide', 2.45, ['cna', 'natrn', 'medaide']),
            ('total', 3.48, NULL)
    ) minimums(standard, minimum, roles) ON roles IS NULL OR list_contains(roles, role)
    WHERE provider_id IS NOT NULL AND work_date IS NOT NULL AND num_patients > 0
    GROUP BY provider_id, work_date, standard, minimum, num_patients
    HAVING count(total_hours) = count(*)
)
GROUP BY provider_id, standard
