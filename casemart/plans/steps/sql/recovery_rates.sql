SELECT country_region,
  if(total_confirmed > 0, total_recovered / total_confirmed * 100, 0) AS recovery_rate
FROM country_totals
