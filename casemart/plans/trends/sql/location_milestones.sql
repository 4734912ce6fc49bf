WITH days AS (
  SELECT *, sum(confirmed) OVER (PARTITION BY location_id ORDER BY full_date) AS running
  FROM daily_confirmed
)
SELECT location_id,
  min(full_date) FILTER (confirmed > 0) AS first_case_date,
  first(full_date ORDER BY confirmed DESC, full_date) AS peak_date,
  max(confirmed) AS peak_confirmed,
  min(full_date) FILTER (running > 50000) AS threshold_date,
  threshold_date - first_case_date AS days_to_threshold
FROM days
GROUP BY location_id
