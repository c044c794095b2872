-- Each file of a known dataset: its header as column names, and its records as lists of fields.
-- uses: landing_zone, bronze_columns
SELECT
    path, dataset, table_name, ingest_date, expected,
    [
        CASE WHEN length(name) <= 40 THEN name ELSE regexp_replace(
            replace(name, 'hours_per_resident_per_day', 'hrs_resday'),
            'number_of_|staffing_|health_|on_the_|most_recent_|in_last_|automatic_'
                || '|_the_nursing_home|_inspections|_to_provide_medicare_and_medicaid_services',
            '', 'g'
        ) END
        FOR name IN [
            trim(regexp_replace(lower(title), '[^a-z0-9]+', '_', 'g'), '_')
            FOR title IN coalesce(lines[1], [])
        ]
    ] AS header,
    lines[2:] AS records
FROM (
    SELECT
        path,
        regexp_extract(path, '^raw/([^/]*)\.csv/', 1) AS dataset,
        TRY_CAST(split_part(path, '/', 3)[13:] AS DATE) AS ingest_date,
        [
            [
                CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            ]
            FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
            IF trim(line) <> ''
        ] AS lines
    FROM landing_zone
    WHERE regexp_full_match(path, 'raw/[^/]*\.csv/ingest_date=\d{4}-\d\d-\d\d/[^/_.][^/]*')
)
JOIN bronze_columns USING (dataset)
WHERE ingest_date IS NOT NULL
