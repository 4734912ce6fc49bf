SELECT *,
  total_deaths / nullif(total_confirmed, 0) * 100 AS fatality_rate,
  if(total_confirmed > 0, total_recovered / total_confirmed * 100, 0) AS recovery_rate,
  upper(country_region) AS title,
  format('{:,}', trunc(total_confirmed)::BIGINT) AS confirmed_text,
  format('{:.2f}%', recovery_rate) AS recovery_rate_text,
  format('{:.1f}%', total_deaths / nullif(sum(total_deaths) OVER (), 0) * 100) AS deaths_share_text
FROM country_totals
