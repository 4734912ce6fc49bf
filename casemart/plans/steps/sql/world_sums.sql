SELECT count(*) AS fact_rows,
  sum(confirmed) AS total_confirmed, sum(deaths) AS total_deaths, sum(recovered) AS total_recovered
FROM fact_cases
