-- Staged rows under the warehouse's names.
SELECT last_update AS full_date, province_state, coalesce(country, '') AS country_region,
  confirmed, deaths, recovered, suspected
FROM staged_feed
