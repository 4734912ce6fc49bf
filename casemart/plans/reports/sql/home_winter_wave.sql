SELECT province_state, year, month, count(*) AS fact_rows,
  sum(confirmed) AS total_confirmed, sum(deaths) AS total_deaths, sum(recovered) AS total_recovered
FROM flat_facts
WHERE country_region = 'Val d''Ébrune' AND full_date BETWEEN DATE '2023-12-15' AND DATE '2024-02-29'
GROUP BY ALL
