-- uses: state_summary
SELECT * EXCLUDE (selection_id) FROM state_summary WHERE selection_id IS NULL
