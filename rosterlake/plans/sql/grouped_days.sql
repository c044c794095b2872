-- Every provider day without a selection, and again for each dashboard selection that keeps it.
-- uses: daily_provider_metrics
SELECT NULL::BIGINT AS selection_id, * FROM daily_provider_metrics
UNION ALL
SELECT selection_id, days.*
FROM daily_provider_metrics days
JOIN dashboard_selections
    ON (start_date IS NULL OR end_date IS NULL OR date BETWEEN start_date AND end_date)
    AND (is_weekday OR weekdays_only IS NOT TRUE)
    AND (coalesce(len(states), 0) = 0 OR list_contains(states, state))
    AND (coalesce(len(providers), 0) = 0 OR list_contains(providers, provider_id))
