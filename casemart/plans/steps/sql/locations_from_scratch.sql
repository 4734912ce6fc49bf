SELECT row_number() OVER (ORDER BY province_state, country_region) AS location_id,
  province_state, country_region
FROM staged_reports
GROUP BY province_state, country_region
