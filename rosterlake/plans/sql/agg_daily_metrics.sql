-- uses: daily_summary
SELECT * EXCLUDE (selection_id) FROM daily_summary WHERE selection_id IS NULL
