SELECT staged_reports.* EXCLUDE (suspected), date_id
FROM staged_reports LEFT JOIN dim_date USING (full_date)
