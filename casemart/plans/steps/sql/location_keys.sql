SELECT * EXCLUDE (suspected)
FROM staged_reports LEFT JOIN dim_location USING (province_state, country_region)
