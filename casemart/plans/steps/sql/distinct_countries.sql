SELECT DISTINCT country_region FROM dim_location
