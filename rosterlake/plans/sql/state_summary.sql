-- uses: grouped_days
SELECT
    selection_id,
    state,
    avg(num_patients) AS avg_num_patients,
    sum(rn_hrs) AS total_rn_hours,
    sum(num_beds)::BIGINT AS total_beds,
    avg(hrs_per_res) AS avg_hrs_per_res,
    avg(occupancy_rate) AS avg_occupancy_rate,
    avg(qm_rating) AS qm_rating,
    avg(num_complaints) AS num_complaints,
    avg(rn_turnover) AS rn_turnover
FROM grouped_days
GROUP BY selection_id, state
