SELECT location_id, date_id, confirmed, deaths, recovered, suspected
FROM staged_reports
JOIN (FROM dim_location UNION ALL FROM staged_locations) USING (province_state, country_region)
JOIN (SELECT date_id, full_date FROM dim_date UNION ALL FROM staged_dates) USING (full_date)
