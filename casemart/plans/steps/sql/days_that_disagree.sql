SELECT full_date, sum(confirmed) AS difference
FROM (
  SELECT full_date, confirmed FROM staged_reports
  UNION ALL
  SELECT full_date, -confirmed FROM flat_facts
)
GROUP BY ALL
HAVING abs(difference) >= 1
