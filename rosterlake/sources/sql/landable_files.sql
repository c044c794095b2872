-- Every drive file with the dataset that it would land as, and the checksum of its content.
SELECT
    *,
    regexp_replace(split_part(name, '/', -1), '(?s)^(.+)\.[^.]+$', '\1') AS dataset,
    sha256(coalesce(content, '')) AS sha256,
    mime_type = 'text/csv' AND list_contains(parents, 'fld_intake') AS watched
FROM drive_files
