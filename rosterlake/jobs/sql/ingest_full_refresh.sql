-- uses: landable_files
SELECT
    format('raw/{0}.csv/ingest_date=2024-08-12/{0}.csv', dataset) AS path,
    dataset,
    file_id,
    count(*) OVER (PARTITION BY dataset) AS candidates,
    sha256
FROM landable_files
WHERE watched
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY modified_time DESC, file_id DESC) = 1
