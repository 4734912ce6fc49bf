-- Each fact that has both its members.
SELECT * FROM fact_cases JOIN dim_location USING (location_id) JOIN dim_date USING (date_id)
