-- uses: provider_summary
SELECT * FROM provider_summary WHERE selection_id IS NOT NULL
