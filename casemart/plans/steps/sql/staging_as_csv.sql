SELECT last_update, nullif(province_state, '') AS province_state, nullif(country, '') AS country,
  confirmed, deaths, recovered, suspected
FROM staged_feed
