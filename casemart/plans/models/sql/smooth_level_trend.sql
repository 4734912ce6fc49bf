WITH RECURSIVE spans AS (
  SELECT location_id, min(full_date) AS first_date, max(full_date) AS last_date,
    count(*) AS observed_days, arg_min(confirmed, full_date) AS first_value
  FROM daily_confirmed GROUP BY ALL
), walk AS (
  SELECT location_id, last_date, observed_days, first_date AS day,
    first_value AS level, 0::DOUBLE AS trend
  FROM spans
  UNION ALL
  SELECT walk.location_id, last_date, observed_days, day + 1,
    level + trend + coalesce(confirmed - (level + trend), 0) / 4,
    trend + coalesce(confirmed - (level + trend), 0) / 32
  FROM walk
  LEFT JOIN daily_confirmed AS daily ON daily.location_id = walk.location_id AND full_date = day + 1
  WHERE day < last_date
)
SELECT location_id, last_date, observed_days, level, trend FROM walk WHERE day = last_date
