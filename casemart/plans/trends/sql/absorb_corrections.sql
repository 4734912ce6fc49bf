WITH daily AS (
  SELECT location_id, full_date, measure, sum(value::DECIMAL(30, 10)) AS value
  FROM (UNPIVOT fact_cases ON confirmed, deaths, recovered INTO NAME measure VALUE value)
  JOIN dim_date USING (date_id)
  GROUP BY ALL
), running AS (
  SELECT *, sum(value) OVER (PARTITION BY location_id, measure ORDER BY full_date) AS so_far
  FROM daily
), lasting AS (
  SELECT *,
    greatest(min(so_far) OVER (PARTITION BY location_id, measure ORDER BY full_date DESC), 0)
      AS kept
  FROM running
), adjusted AS (
  SELECT *,
    kept - lag(kept, 1, 0) OVER (PARTITION BY location_id, measure ORDER BY full_date) AS remaining
  FROM lasting
)
SELECT location_id, full_date,
  (max(remaining) FILTER (measure = 'confirmed'))::DOUBLE AS confirmed,
  (max(remaining) FILTER (measure = 'deaths'))::DOUBLE AS deaths,
  (max(remaining) FILTER (measure = 'recovered'))::DOUBLE AS recovered,
  bool_or(remaining <> value) AS is_adjusted
FROM adjusted
GROUP BY ALL
