SELECT country_region,
  sum(confirmed) AS total_confirmed, sum(deaths) AS total_deaths, sum(recovered) AS total_recovered,
  row_number() OVER (ORDER BY total_confirmed DESC, country_region) AS confirmed_position,
  row_number() OVER (ORDER BY total_deaths DESC, country_region) AS deaths_position,
  row_number() OVER (ORDER BY total_recovered DESC, country_region) AS recovered_position,
  if(total_confirmed > 50000, total_deaths / total_confirmed * 100, NULL) AS fatality_rate,
  if(total_confirmed > 0, total_recovered / total_confirmed * 100, 0) AS recovery_rate,
  true AS is_match
FROM kept_reports
GROUP BY country_region
