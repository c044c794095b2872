-- uses: landed_drops
SELECT
    path, dataset, ingest_date,
    CASE
        WHEN dataset IS NULL THEN 'ignored'
        WHEN len(records) = 0 THEN 'empty'
        WHEN NOT (list_has_all(header, expected) AND list_has_all(expected, header))
            THEN 'schema_drift'
        WHEN header <> expected THEN 'reordered'
        WHEN len([1 FOR fields IN records IF len(fields) <> len(header)]) > 0 THEN 'ragged'
        ELSE 'ok'
    END AS status,
    len(drops.records) AS records,
    len([1 FOR fields IN drops.records IF len(fields) < len(header)]) AS short_records,
    len([1 FOR fields IN drops.records IF len(fields) > len(header)]) AS long_records,
    len([1 FOR name IN expected IF NOT list_contains(header, name)])::INTEGER AS missing_columns,
    len([1 FOR name IN header IF NOT list_contains(expected, name)])::INTEGER AS unknown_columns
FROM landing_files
LEFT JOIN landed_drops drops USING (path)
