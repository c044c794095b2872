WITH RECURSIVE placed(file_id, depth) USING KEY (file_id) AS (
    SELECT file_id, 1 FROM drive_files WHERE list_contains(parents, 'fld_intake')
    UNION ALL
    SELECT DISTINCT child.file_id, depth + 1
    FROM placed
    JOIN (SELECT file_id, unnest(parents) AS parent FROM drive_files) child
        ON parent = placed.file_id
    WHERE child.file_id NOT IN (SELECT file_id FROM recurring.placed)
)
SELECT file_id, name, depth, depth > 1 AS overlooked
FROM drive_files
JOIN placed USING (file_id)
WHERE mime_type = 'text/csv'
