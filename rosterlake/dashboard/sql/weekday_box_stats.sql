-- uses: boxes
SELECT * RENAME (box AS day_of_week_name) FROM boxes WHERE metric <> 'capped_hrs_per_res'
