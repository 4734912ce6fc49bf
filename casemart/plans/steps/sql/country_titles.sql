SELECT DISTINCT country_region, upper(country_region) AS title FROM dim_location
