-- uses: filtered_daily_metrics
SELECT
    selection_id,
    coalesce(sum(num_patients), 0)::BIGINT AS total_residents,
    coalesce(sum(rn_hours), 0) AS total_rn_hours,
    avg(hrs_per_res) AS hrs_per_res,
    avg(occupancy_rate) AS occupancy_rate
FROM dashboard_selections
LEFT JOIN filtered_daily_metrics USING (selection_id)
GROUP BY selection_id
