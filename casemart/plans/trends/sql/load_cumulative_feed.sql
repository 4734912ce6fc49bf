WITH last_known AS (
  SELECT province_state, country_region, count(*) AS fact_rows,
    arg_max(confirmed, report_date) AS confirmed,
    arg_max(deaths, report_date) AS deaths,
    arg_max(recovered, report_date) AS recovered
  FROM standing_issues GROUP BY ALL
)
SELECT province_state, country_region, fact_rows, coalesce(confirmed, 0) AS total_confirmed,
  coalesce(deaths, 0) AS total_deaths, coalesce(recovered, 0) AS total_recovered
FROM last_known
