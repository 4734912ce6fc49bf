SELECT sum(confirmed) AS total_confirmed, sum(deaths) AS total_deaths,
  sum(recovered) AS total_recovered,
  format('{:,}', trunc(total_confirmed)::BIGINT) AS confirmed_text,
  format('{:,}', trunc(total_deaths)::BIGINT) AS deaths_text,
  format('{:,}', trunc(total_recovered)::BIGINT) AS recovered_text
FROM fact_cases
