SELECT country_region, total_deaths / nullif(total_confirmed, 0) * 100 AS fatality_rate,
  format('{:.2f}%', if(fatality_rate = 0, 0, fatality_rate)) AS fatality_rate_text
FROM country_totals
