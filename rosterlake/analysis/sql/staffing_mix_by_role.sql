-- uses: role_hours
SELECT
    *,
    total_hours / resident_days AS hrs_per_res,
    contractor_hours / nullif(total_hours, 0) AS contractor_share
FROM (
    SELECT
        provider_state,
        date_trunc('month', work_date)::DATE AS month,
        role,
        sum(total_hours) AS total_hours,
        sum(employee_hours) AS employee_hours,
        sum(contractor_hours) AS contractor_hours,
        sum(num_patients)::BIGINT AS resident_days
    FROM role_hours
    WHERE provider_id IS NOT NULL AND work_date IS NOT NULL AND num_patients > 0
        AND total_hours + employee_hours + contractor_hours IS NOT NULL
    GROUP BY ALL
)
