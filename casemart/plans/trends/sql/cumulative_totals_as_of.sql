WITH sundays AS (
  SELECT unnest(generate_series(
    date_trunc('week', min(received_at)), date_trunc('week', max(received_at)), INTERVAL 7 DAYS
  ))::DATE + 6 AS as_of
  FROM dated_issues
), known AS (
  SELECT as_of, province_state, country_region,
    arg_max(confirmed, (report_date, received_at, row_id)) AS confirmed,
    arg_max(deaths, (report_date, received_at, row_id)) AS deaths,
    arg_max(recovered, (report_date, received_at, row_id)) AS recovered
  FROM sundays JOIN dated_issues ON received_at::DATE <= as_of
  GROUP BY ALL
)
SELECT as_of, country_region, count(*) AS locations,
  coalesce(sum(confirmed), 0) AS total_confirmed,
  coalesce(sum(deaths), 0) AS total_deaths,
  coalesce(sum(recovered), 0) AS total_recovered
FROM known
GROUP BY ALL
