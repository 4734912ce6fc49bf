SELECT dense_rank() OVER (ORDER BY province_state, country_region) AS location_id,
  dense_rank() OVER (ORDER BY full_date) AS date_id,
  confirmed, deaths, recovered, suspected
FROM staged_reports
