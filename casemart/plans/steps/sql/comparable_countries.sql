SELECT * FROM country_totals WHERE total_confirmed > 50000
