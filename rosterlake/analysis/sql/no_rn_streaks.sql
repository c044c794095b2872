-- uses: clean_staffing_levels
SELECT
    provider_id,
    min(work_date) AS streak_start,
    max(work_date) AS streak_end,
    count(*)::INTEGER AS streak_days,
    sum(num_patients)::BIGINT AS resident_days
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY provider_id ORDER BY work_date) AS streak
    FROM (
        SELECT *, lag(work_date) OVER (PARTITION BY provider_id ORDER BY work_date)
            IS DISTINCT FROM work_date - 1 AS starts
        FROM clean_staffing_levels
        WHERE provider_id IS NOT NULL AND work_date IS NOT NULL AND num_patients > 0
            AND hrs_registered_nurses = 0
            AND hrs_registered_nurses_onduty = 0
            AND hrs_registered_nurse_admins = 0
    )
)
GROUP BY provider_id, streak
