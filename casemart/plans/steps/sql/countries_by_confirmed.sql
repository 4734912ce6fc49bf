SELECT country_region, total_confirmed FROM country_totals ORDER BY 2 DESC, 1
