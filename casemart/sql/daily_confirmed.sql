-- Confirmed cases per location and day with facts.
SELECT location_id, full_date, sum(confirmed) AS confirmed
FROM fact_cases JOIN dim_date USING (date_id)
GROUP BY ALL
