-- uses: page_summary, dashboard_filter_options
SELECT panel, label, value FROM page_summary
UNION ALL
SELECT kind, value, position FROM dashboard_filter_options
