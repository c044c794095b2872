-- uses: clean_providers, daily_provider_metrics
SELECT *, rn_hours / nullif(resident_days, 0) AS hrs_per_res
FROM (
    SELECT
        affiliated_entity_id,
        count(*) AS providers,
        count(DISTINCT provider_state) AS states,
        sum(num_certified_beds)::BIGINT AS beds,
        sum(fines_total_dollars) AS fines_total_dollars,
        avg(overall_rating) AS avg_overall_rating,
        avg(rn_turnover) AS avg_rn_turnover
    FROM clean_providers
    WHERE provider_id IS NOT NULL AND affiliated_entity_id IS NOT NULL
    GROUP BY affiliated_entity_id
)
LEFT JOIN (
    SELECT affiliated_entity_id, sum(rn_hrs) AS rn_hours, sum(num_patients)::BIGINT AS resident_days
    FROM daily_provider_metrics
    JOIN clean_providers USING (provider_id)
    GROUP BY affiliated_entity_id
) USING (affiliated_entity_id)
