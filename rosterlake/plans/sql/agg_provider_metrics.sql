-- uses: provider_summary
SELECT * EXCLUDE (selection_id) FROM provider_summary WHERE selection_id IS NULL
