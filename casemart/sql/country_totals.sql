-- The totals of each country with facts.
SELECT country_region,
  sum(confirmed) AS total_confirmed, sum(deaths) AS total_deaths, sum(recovered) AS total_recovered
FROM fact_cases JOIN dim_location USING (location_id)
GROUP BY ALL
