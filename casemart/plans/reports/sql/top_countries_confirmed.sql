SELECT country_region, total_confirmed
FROM country_totals
ORDER BY total_confirmed DESC, country_region
LIMIT 10
