SELECT coalesce(sum(total_deaths), 0) AS total_deaths
FROM (FROM country_totals ORDER BY total_deaths DESC OFFSET 5)
