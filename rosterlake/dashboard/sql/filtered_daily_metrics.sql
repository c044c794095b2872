-- uses: daily_summary
SELECT * FROM daily_summary WHERE selection_id IS NOT NULL
