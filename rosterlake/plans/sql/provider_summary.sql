-- uses: grouped_days
SELECT
    selection_id, provider_id, provider_name, state, ownership_type,
    avg(num_patients) AS avg_num_patients,
    sum(rn_hrs) AS total_rn_hours,
    avg(hrs_per_res) AS avg_hrs_per_res,
    avg(occupancy_rate) AS avg_occupancy_rate,
    num_beds, readmission_rate, num_complaints, rn_turnover, qm_rating
FROM grouped_days
GROUP BY ALL
