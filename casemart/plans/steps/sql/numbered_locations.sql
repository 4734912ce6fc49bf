SELECT row_number() OVER (ORDER BY country_region, province_state) AS position, * FROM dim_location
