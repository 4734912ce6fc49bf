SELECT row_number() OVER (ORDER BY total_deaths DESC, country_region) AS position,
  country_region, total_deaths
FROM country_totals
