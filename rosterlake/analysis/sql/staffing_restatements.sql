-- uses: staffing_deliveries
SELECT
    provider_id,
    work_date,
    ingest_date,
    lag(ingest_date) OVER arrival AS previous_ingest_date,
    num_patients,
    lag(num_patients) OVER arrival AS previous_num_patients,
    hrs_registered_nurses AS rn_hrs,
    lag(hrs_registered_nurses) OVER arrival AS previous_rn_hrs
FROM staffing_deliveries
WHERE provider_id IS NOT NULL AND work_date IS NOT NULL
WINDOW arrival AS (PARTITION BY provider_id, work_date ORDER BY ingest_date)
QUALIFY previous_ingest_date IS NOT NULL AND (
    num_patients IS DISTINCT FROM previous_num_patients OR rn_hrs IS DISTINCT FROM previous_rn_hrs
)
