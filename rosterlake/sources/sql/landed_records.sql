-- One row per data record, with its values in the order of the bronze table's columns.
-- uses: landed_drops
SELECT table_name, path, ingest_date, [nullif(fields[place], '') FOR place IN places] AS cells
FROM (
    SELECT table_name, path, ingest_date, places, unnest(records) AS fields
    FROM (SELECT *, [list_position(header, name) FOR name IN expected] AS places FROM landed_drops)
)
