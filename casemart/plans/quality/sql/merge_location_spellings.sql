WITH id_map AS (
  SELECT location_id, min(location_id) OVER (
    PARTITION BY
      regexp_replace(trim(lower(nfc_normalize(province_state)), ' '), ' +', ' ', 'g'),
      regexp_replace(trim(lower(nfc_normalize(country_region)), ' '), ' +', ' ', 'g')
  ) AS surviving_id
  FROM dim_location
)
SELECT survivor.*, count(DISTINCT id_map.location_id) AS members, count(date_id) AS fact_rows,
  coalesce(sum(confirmed), 0) AS total_confirmed,
  coalesce(sum(deaths), 0) AS total_deaths,
  coalesce(sum(recovered), 0) AS total_recovered
FROM id_map
LEFT JOIN fact_cases USING (location_id)
JOIN dim_location AS survivor ON survivor.location_id = surviving_id
GROUP BY ALL
