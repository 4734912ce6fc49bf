SELECT province_state, country_region, report_date,
  confirmed - coalesce(lag(confirmed IGNORE NULLS) OVER history, 0) AS new_confirmed,
  deaths - coalesce(lag(deaths IGNORE NULLS) OVER history, 0) AS new_deaths,
  recovered - coalesce(lag(recovered IGNORE NULLS) OVER history, 0) AS new_recovered,
  report_date - lag(report_date) OVER history AS days_since_previous
FROM standing_issues
WINDOW history AS (PARTITION BY province_state, country_region ORDER BY report_date)
