-- uses: daily_provider_metrics
SELECT
    provider_id, date, occupancy_rate, hrs_per_res,
    (count(*) OVER recent)::INTEGER AS frame_rows,
    min(date) OVER recent AS frame_start,
    avg(occupancy_rate) OVER recent AS occ_7d,
    avg(hrs_per_res) OVER recent AS hpr_7d
FROM daily_provider_metrics
WINDOW recent AS (PARTITION BY provider_id ORDER BY date ROWS 6 PRECEDING)
