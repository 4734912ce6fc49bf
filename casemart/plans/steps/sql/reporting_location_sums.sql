SELECT province_state, country_region,
  sum(confirmed) AS total_confirmed, sum(deaths) AS total_deaths, sum(recovered) AS total_recovered
FROM dim_location LEFT JOIN fact_cases USING (location_id)
GROUP BY ALL
HAVING total_confirmed IS NOT NULL
