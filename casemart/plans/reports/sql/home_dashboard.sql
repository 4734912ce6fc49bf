SELECT chart AS panel, position, label, value FROM chart_lines WHERE chart <> 'top_recovered'
UNION ALL
SELECT 'countries', row_number() OVER (ORDER BY country_region), country_region, NULL
FROM dim_location GROUP BY country_region
UNION ALL
SELECT 'world', unnest([1, 2, 3]), unnest(['confirmed', 'deaths', 'recovered']),
  unnest([sum(confirmed), sum(deaths), sum(recovered)])
FROM fact_cases
UNION ALL
SELECT 'country', unnest([1, 2, 3, 4]),
  unnest(['confirmed', 'deaths', 'recovered', 'recovery_rate']),
  unnest([
    total_confirmed, total_deaths, total_recovered,
    if(total_confirmed > 0, total_recovered / total_confirmed * 100, 0)
  ])
FROM country_totals WHERE country_region = 'Val d''Ébrune'
