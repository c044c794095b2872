-- uses: landed_records, bronze_cells
SELECT
    table_name, ingest_date, files,
    len(delivered) AS landed_records,
    coalesce(len(loaded), 0) AS bronze_rows,
    CASE
        WHEN loaded IS NULL THEN 'not_loaded'
        WHEN loaded IS NOT DISTINCT FROM delivered THEN 'loaded'
        ELSE 'differs'
    END AS status
FROM (
    SELECT
        table_name, ingest_date,
        count(DISTINCT path) AS files,
        list(cells ORDER BY cells) AS delivered
    FROM landed_records
    GROUP BY ALL
)
LEFT JOIN (
    SELECT table_name, ingest_date, list(cells ORDER BY cells) AS loaded
    FROM bronze_cells
    GROUP BY ALL
) USING (table_name, ingest_date)
