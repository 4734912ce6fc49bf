SELECT country_region, total_deaths,
  total_deaths / nullif(sum(total_deaths) OVER (), 0) * 100 AS deaths_share
FROM country_totals
