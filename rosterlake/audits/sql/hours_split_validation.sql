-- uses: role_hours
SELECT
    provider_id, work_date, role,
    CASE
        WHEN total_hours + employee_hours + contractor_hours IS NULL THEN 'missing'
        WHEN total_hours < 0 OR employee_hours < 0 OR contractor_hours < 0 THEN 'negative'
        WHEN abs(total_hours - (employee_hours + contractor_hours)) > 0.015 THEN 'mismatch'
    END AS problem,
    total_hours, employee_hours, contractor_hours
FROM role_hours
WHERE problem IS NOT NULL
