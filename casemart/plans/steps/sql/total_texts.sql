SELECT *,
  format('{:,}', trunc(total_confirmed)::BIGINT) AS confirmed_text,
  format('{:,}', trunc(total_deaths)::BIGINT) AS deaths_text,
  format('{:,}', trunc(total_recovered)::BIGINT) AS recovered_text
FROM country_totals
