SELECT row_id, location_id, date_id, coalesce(has_facts, false) AS already_loaded
FROM kept_reports
LEFT JOIN dim_location USING (province_state, country_region)
LEFT JOIN dim_date USING (full_date)
LEFT JOIN (SELECT DISTINCT location_id, date_id, true AS has_facts FROM fact_cases)
  USING (location_id, date_id)
