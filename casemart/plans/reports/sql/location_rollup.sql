SELECT 'province' AS grain, country_region, province_state,
  sum(confirmed) AS total_confirmed, sum(deaths) AS total_deaths, sum(recovered) AS total_recovered,
  total_confirmed / nullif(sum(total_confirmed) OVER (PARTITION BY country_region), 0) * 100
    AS share_pct
FROM fact_cases JOIN dim_location USING (location_id)
GROUP BY country_region, province_state
UNION ALL
SELECT 'country', country_region, NULL, total_confirmed, total_deaths, total_recovered,
  total_confirmed / nullif(sum(total_confirmed) OVER (), 0) * 100
FROM country_totals
UNION ALL
SELECT 'world', NULL, NULL, sum(total_confirmed), sum(total_deaths), sum(total_recovered), NULL
FROM country_totals
HAVING count(*) > 0
