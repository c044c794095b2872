-- uses: clean_staffing_levels
SELECT
    provider_id, work_date, provider_state, num_patients, role,
    hours[3 * place + 1] AS total_hours,
    hours[3 * place + 2] AS employee_hours,
    hours[3 * place + 3] AS contractor_hours
FROM (
    SELECT
        *,
        list_value(*COLUMNS('^hrs_')) AS hours,
        unnest(['rndon', 'rnadmin', 'rn', 'lpnadmin', 'lpn', 'cna', 'natrn', 'medaide']) AS role,
        unnest(range(8)) AS place
    FROM clean_staffing_levels
)
