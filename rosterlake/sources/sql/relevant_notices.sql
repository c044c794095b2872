SELECT file.id AS file_id, file.name AS file_name, change_time
FROM drive_changes
WHERE NOT removed AND change_type = 'file'
    AND file.mime_type = 'text/csv' AND list_contains(file.parents, 'fld_intake')
