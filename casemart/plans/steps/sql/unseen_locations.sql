SELECT province_state, country_region, count(*) AS staged_rows
FROM staged_reports ANTI JOIN dim_location USING (province_state, country_region)
GROUP BY ALL
