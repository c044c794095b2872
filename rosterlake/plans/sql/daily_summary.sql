-- uses: grouped_days
SELECT
    selection_id, date, day_of_week, day_of_week_name, is_weekday,
    sum(days.num_patients)::BIGINT AS num_patients,
    avg(days.occupancy_rate) AS occupancy_rate,
    sum(rn_hrs) AS rn_hours,
    sum(rn_hrs) / nullif(sum(days.num_patients), 0) AS hrs_per_res,
    avg(avg(days.occupancy_rate)) OVER recent AS occ_7d,
    avg(sum(rn_hrs) / nullif(sum(days.num_patients), 0)) OVER recent AS hpr_7d
FROM grouped_days days
GROUP BY selection_id, date, day_of_week, day_of_week_name, is_weekday
WINDOW recent AS (PARTITION BY selection_id ORDER BY date ROWS 6 PRECEDING)
