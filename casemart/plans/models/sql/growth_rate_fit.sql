WITH recent AS (
  SELECT location_id, full_date - (SELECT max(full_date) FROM dim_date) AS day,
    ln(confirmed) AS log_cases
  FROM daily_confirmed WHERE confirmed > 0
)
SELECT location_id, count(*) AS days_used,
  exp(regr_slope(log_cases, day)) AS daily_factor,
  exp(regr_intercept(log_cases, day)) AS fitted_latest,
  if(regr_slope(log_cases, day) > 0.001, ln(2) / regr_slope(log_cases, day), NULL) AS doubling_days
FROM recent
WHERE day > -28
GROUP BY location_id
HAVING count(*) >= 7
