-- uses: clean_staffing_levels, provider_snapshots
SELECT
    days.provider_id,
    work_date,
    num_patients,
    known.ingest_date AS snapshot_date,
    num_certified_beds AS num_beds,
    ownership_type,
    num_patients / nullif(num_certified_beds, 0) AS occupancy_rate
FROM clean_staffing_levels days
ASOF LEFT JOIN provider_snapshots known
    ON days.provider_id = known.provider_id AND work_date >= known.ingest_date
WHERE days.provider_id IS NOT NULL AND work_date IS NOT NULL
