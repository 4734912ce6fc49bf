SELECT full_date, count(*) AS fact_rows FROM fact_cases JOIN dim_date USING (date_id) GROUP BY ALL
