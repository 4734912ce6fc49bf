WITH calendar AS (
  SELECT location_id, unnest(
    generate_series(min(full_date), (SELECT max(full_date) FROM dim_date), INTERVAL 1 DAY)
  )::DATE AS full_date
  FROM daily_confirmed GROUP BY location_id
), silent AS (
  SELECT *,
    full_date - (row_number() OVER (PARTITION BY location_id ORDER BY full_date))::INT AS run
  FROM calendar ANTI JOIN daily_confirmed USING (location_id, full_date)
)
SELECT location_id, min(full_date) AS gap_start, max(full_date) AS gap_end, count(*) AS gap_days,
  gap_end = (SELECT max(full_date) FROM dim_date) AS is_open
FROM silent
GROUP BY location_id, run
