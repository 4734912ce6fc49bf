WITH periods AS (
  SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain,
    unnest([
      printf('%04d-%02d', year, month), printf('%04d-Q%d', year, quarter),
      printf('%04d', year), 'all'
    ]) AS period_label
  FROM flat_facts
)
SELECT country_region, grain, period_label,
  sum(confirmed) AS total_confirmed, sum(deaths) AS total_deaths, sum(recovered) AS total_recovered,
  count(DISTINCT location_id) AS reporting_locations,
  total_deaths / nullif(total_confirmed, 0) * 100 AS fatality_rate
FROM periods
GROUP BY country_region, grain, period_label
