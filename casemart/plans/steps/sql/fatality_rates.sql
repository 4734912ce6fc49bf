SELECT country_region, total_deaths / nullif(total_confirmed, 0) * 100 AS fatality_rate
FROM country_totals
