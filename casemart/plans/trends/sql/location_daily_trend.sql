WITH calendar AS (
  SELECT location_id,
    unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS full_date
  FROM daily_confirmed GROUP BY location_id
), filled AS (
  SELECT location_id, full_date, confirmed IS NOT NULL AS reported,
    coalesce(confirmed, 0) AS confirmed
  FROM calendar LEFT JOIN daily_confirmed USING (location_id, full_date)
)
SELECT *, sum(confirmed) OVER history AS running_confirmed,
  if(row_number() OVER history > 6, sum(confirmed) OVER (history ROWS 6 PRECEDING) / 7, NULL)
    AS mean_7d
FROM filled
WINDOW history AS (PARTITION BY location_id ORDER BY full_date)
