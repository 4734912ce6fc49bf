SELECT full_date,
  sum(confirmed) AS total_confirmed, sum(deaths) AS total_deaths, sum(recovered) AS total_recovered
FROM fact_cases JOIN dim_date USING (date_id)
GROUP BY ALL
ORDER BY full_date
