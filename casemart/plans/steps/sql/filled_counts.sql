SELECT row_id, coalesce(confirmed, 0) AS confirmed, coalesce(deaths, 0) AS deaths,
  coalesce(recovered, 0) AS recovered
FROM dated_feed
