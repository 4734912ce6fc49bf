WITH delays AS (
  SELECT country_region, received_at::DATE - full_date AS days, if(days >= 0, days, NULL) AS delay
  FROM kept_reports
)
SELECT country_region,
  count(delay) AS report_rows,
  count(*) FILTER (days < 0) AS future_rows,
  count(*) FILTER (days > 3) AS late_rows,
  avg(delay) AS mean_delay,
  quantile_disc(delay, 0.5) AS median_delay,
  quantile_disc(delay, 0.95) AS p95_delay,
  max(delay) AS max_delay
FROM delays
GROUP BY ALL
