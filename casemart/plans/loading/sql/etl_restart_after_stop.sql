WITH visible AS (
  SELECT 'restarted' AS stage, * FROM kept_reports
  UNION ALL
  SELECT 'stopped', * FROM kept_reports
  WHERE received_at < (SELECT date_trunc('month', max(received_at)) FROM kept_reports)
)
SELECT stage,
  count(DISTINCT (province_state, country_region)) FILTER (row_id IS NOT NULL) AS locations,
  count(DISTINCT full_date) AS dates,
  count(row_id) AS fact_rows,
  coalesce(sum(confirmed), 0) AS total_confirmed,
  coalesce(sum(deaths), 0) AS total_deaths,
  coalesce(sum(recovered), 0) AS total_recovered
FROM (VALUES ('stopped'), ('restarted')) AS stages (stage) LEFT JOIN visible USING (stage)
GROUP BY ALL
