WITH RECURSIVE fit AS (
  SELECT 0 AS sweep, country_region, location_id, full_date, greatest(sum(confirmed), 0) AS cases,
    0::DOUBLE AS size, 1::DOUBLE AS factor
  FROM flat_facts GROUP BY country_region, location_id, full_date
  UNION ALL
  SELECT sweep + 1, country_region, location_id, full_date, cases, next_size,
    coalesce(sum(cases) OVER same_day / nullif(sum(next_size) OVER same_day, 0), 0)
  FROM (
    SELECT *, coalesce(sum(cases) OVER same_place / nullif(sum(factor) OVER same_place, 0), 0)
      AS next_size
    FROM fit WHERE sweep < 10
    WINDOW same_place AS (PARTITION BY location_id)
  )
  WINDOW same_day AS (PARTITION BY country_region, full_date)
), sizes AS (
  SELECT country_region, location_id, max(size) AS size,
    min(full_date) AS first_date, max(full_date) AS last_date
  FROM fit WHERE sweep = 10 GROUP BY ALL
), curves AS (
  SELECT country_region, full_date, max(factor) AS factor FROM fit WHERE sweep = 10 GROUP BY ALL
)
SELECT location_id, full_date, size * factor AS estimated_confirmed
FROM sizes
JOIN curves USING (country_region)
ANTI JOIN daily_confirmed USING (location_id, full_date)
WHERE full_date BETWEEN first_date AND last_date
