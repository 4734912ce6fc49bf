SELECT country_region, total_recovered
FROM country_totals
ORDER BY total_recovered DESC, country_region
LIMIT 10
