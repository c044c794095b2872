-- uses: agg_daily_metrics, weekday_box_stats, rating_box_stats, staffing_outcome_scatter
-- uses: ownership_bar_totals, state_bar_ranking, top_providers_by_rn_hours
-- uses: top_providers_by_hours_per_resident, bottom_providers_by_hours_per_resident
SELECT
    'dashboard_kpis' AS panel,
    unnest(['total_residents', 'total_rn_hours', 'hrs_per_res', 'occupancy_rate']) AS label,
    unnest([
        coalesce(sum(num_patients), 0)::DOUBLE, coalesce(sum(rn_hours), 0),
        avg(hrs_per_res), avg(occupancy_rate)
    ]) AS value
FROM agg_daily_metrics
UNION ALL
SELECT 'daily_trend_lines', date::VARCHAR, hpr_7d FROM agg_daily_metrics
UNION ALL
SELECT 'weekday_box_stats', day_of_week_name, median
FROM weekday_box_stats
WHERE metric = 'hrs_per_res'
UNION ALL
SELECT 'rating_box_stats', qm_rating::VARCHAR, median FROM rating_box_stats
UNION ALL
SELECT 'staffing_outcome_scatter', outcome, count(*) FROM staffing_outcome_scatter GROUP BY outcome
UNION ALL
SELECT 'ownership_bar_totals', ownership_type, total_hrs_per_res FROM ownership_bar_totals
UNION ALL
SELECT 'state_bar_ranking', state, avg_hrs_per_res FROM state_bar_ranking
UNION ALL
SELECT 'top_providers_by_rn_hours', provider_id, total_rn_hours FROM top_providers_by_rn_hours
UNION ALL
SELECT 'top_providers_by_hours_per_resident', provider_id, avg_hrs_per_res
FROM top_providers_by_hours_per_resident
UNION ALL
SELECT 'bottom_providers_by_hours_per_resident', provider_id, avg_hrs_per_res
FROM bottom_providers_by_hours_per_resident
