-- The raw rows that survive cleaning, as the warehouse would store them.
SELECT row_id, received_at, full_date,
  coalesce(province_state, 'Unknown') AS province_state,
  coalesce(country_region, '') AS country_region,
  coalesce(confirmed, 0) AS confirmed,
  coalesce(deaths, 0) AS deaths,
  coalesce(recovered, 0) AS recovered
FROM dated_feed
WHERE full_date IS NOT NULL
