-- uses: boxes
SELECT box::INTEGER AS qm_rating, * EXCLUDE (metric, box)
FROM boxes
WHERE metric = 'capped_hrs_per_res'
