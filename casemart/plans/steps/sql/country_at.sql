SELECT 1 AS position, country_region FROM dim_location ORDER BY country_region LIMIT 1
