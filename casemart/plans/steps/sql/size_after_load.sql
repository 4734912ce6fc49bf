SELECT (SELECT count(*) FROM dim_location) + (SELECT count(*) FROM staged_locations) AS locations,
  (SELECT count(*) FROM dim_date) + (SELECT count(*) FROM staged_dates) AS dates,
  count(*) AS fact_rows, coalesce(sum(confirmed), 0) AS total_confirmed,
  coalesce(sum(deaths), 0) AS total_deaths, coalesce(sum(recovered), 0) AS total_recovered
FROM (FROM fact_cases UNION ALL BY NAME FROM staged_feed)
