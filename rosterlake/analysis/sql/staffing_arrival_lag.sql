-- uses: typed_staffing
SELECT
    work_week,
    ingest_date,
    (ingest_date - work_week)::INTEGER AS lag_days,
    count(*) AS arrived,
    sum(count(*)) OVER (PARTITION BY work_week ORDER BY ingest_date)::BIGINT AS arrived_so_far,
    arrived_so_far / sum(count(*)) OVER (PARTITION BY work_week) AS completeness
FROM (
    SELECT date_trunc('week', work_date)::DATE AS work_week, min(ingest_date) AS ingest_date
    FROM typed_staffing
    WHERE provider_id IS NOT NULL AND work_date IS NOT NULL
    GROUP BY provider_id, work_date
)
GROUP BY work_week, ingest_date
