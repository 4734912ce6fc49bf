SELECT location_id, province_state, count(date_id) AS fact_rows
FROM dim_location LEFT JOIN fact_cases USING (location_id)
WHERE country_region = 'Val d''Ébrune'
GROUP BY ALL
