SELECT row_id, full_date AS last_update,
  coalesce(province_state, 'Unknown') AS province_state, country_region AS country,
  coalesce(confirmed, 0) AS confirmed,
  coalesce(deaths, 0) AS deaths,
  coalesce(recovered, 0) AS recovered,
  0 AS suspected, remark
FROM dated_feed
WHERE full_date IS NOT NULL
