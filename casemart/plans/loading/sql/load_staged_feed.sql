WITH members AS (
  SELECT *, false AS is_new FROM dim_location
  UNION ALL
  SELECT *, true FROM staged_locations
), facts AS (
  SELECT location_id, date_id::VARCHAR AS day, confirmed, deaths, recovered FROM fact_cases
  UNION ALL
  SELECT location_id, coalesce(date_id::VARCHAR, full_date::VARCHAR), confirmed, deaths, recovered
  FROM staged_reports
  JOIN members USING (province_state, country_region)
  LEFT JOIN dim_date USING (full_date)
)
SELECT province_state, country_region, location_id, is_new,
  count(day) AS fact_rows, count(DISTINCT day) AS fact_days,
  coalesce(sum(confirmed), 0) AS total_confirmed,
  coalesce(sum(deaths), 0) AS total_deaths,
  coalesce(sum(recovered), 0) AS total_recovered
FROM members LEFT JOIN facts USING (location_id)
GROUP BY ALL
