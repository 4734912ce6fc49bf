SELECT country_region, nullif(total_confirmed, 0) AS rate_base FROM country_totals
