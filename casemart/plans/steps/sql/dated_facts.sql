SELECT location_id, full_date, confirmed, deaths, recovered
FROM fact_cases JOIN dim_date USING (date_id)
