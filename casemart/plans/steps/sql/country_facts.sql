SELECT province_state, country_region, date_id, confirmed, deaths, recovered
FROM fact_cases JOIN dim_location USING (location_id)
WHERE country_region = 'Val d''Ébrune'
