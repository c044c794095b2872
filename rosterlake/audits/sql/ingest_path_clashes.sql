-- uses: landable_files
SELECT
    dataset, file_id, name, modified_time,
    first_value(file_id) OVER newest_first AS landed_file_id,
    md5_checksum = first_value(md5_checksum) OVER newest_first AS same_content
FROM landable_files
WHERE watched
WINDOW newest_first AS (PARTITION BY dataset ORDER BY modified_time DESC, file_id DESC)
QUALIFY row_number() OVER newest_first > 1
