-- uses: state_summary
SELECT * FROM state_summary WHERE selection_id IS NOT NULL
