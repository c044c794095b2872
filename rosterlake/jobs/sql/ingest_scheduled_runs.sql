-- uses: landable_files, relevant_notices
SELECT
    format('raw/{0}.csv/ingest_date={1}/{0}.csv', dataset, run_time::DATE::VARCHAR) AS path,
    run_time::DATE AS ingest_date,
    run_id, file_id, sha256
FROM (
    SELECT *, max(run_time) FILTER (persist_state) OVER (
        ORDER BY run_time, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS since
    FROM ingest_runs
) runs
JOIN landable_files files ON full_refresh IS NOT TRUE OR (watched AND modified_time <= run_time)
WHERE full_refresh OR EXISTS (
    FROM relevant_notices notices
    WHERE notices.file_id = files.file_id
        AND change_time <= run_time AND (since IS NULL OR change_time > since)
)
QUALIFY row_number() OVER (
    PARTITION BY dataset, run_time::DATE
    ORDER BY run_time DESC, run_id DESC, modified_time DESC, file_id DESC
) = 1
