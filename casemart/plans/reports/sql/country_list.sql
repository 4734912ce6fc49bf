SELECT row_number() OVER (ORDER BY country_region) AS position, country_region
FROM dim_location
GROUP BY country_region
