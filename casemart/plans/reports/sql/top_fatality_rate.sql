SELECT country_region, total_deaths / total_confirmed * 100 AS fatality_rate
FROM country_totals
WHERE total_confirmed > 50000
ORDER BY fatality_rate DESC, country_region
LIMIT 10
