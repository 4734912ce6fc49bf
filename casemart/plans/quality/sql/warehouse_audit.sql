SELECT 'facts_without_location' AS check_name, count(*) AS findings
FROM fact_cases ANTI JOIN dim_location USING (location_id)
UNION ALL
SELECT 'facts_without_date', count(*) FROM fact_cases ANTI JOIN dim_date USING (date_id)
UNION ALL
SELECT 'unused_locations', count(*) FROM dim_location ANTI JOIN fact_cases USING (location_id)
UNION ALL
SELECT 'unused_dates', count(*) FROM dim_date ANTI JOIN fact_cases USING (date_id)
UNION ALL
SELECT 'repeated_location_days', count(*)
FROM (SELECT 1 FROM fact_cases GROUP BY location_id, date_id HAVING count(*) > 1)
UNION ALL
SELECT 'repeated_facts', count(*) - count(DISTINCT fact_cases) FROM fact_cases
UNION ALL
SELECT 'negative_facts', count(*) FROM fact_cases WHERE confirmed < 0 OR deaths < 0 OR recovered < 0
UNION ALL
SELECT 'blank_country_facts', count(*)
FROM fact_cases JOIN dim_location USING (location_id) WHERE country_region = ''
UNION ALL
SELECT 'calendar_holes', coalesce(max(full_date) - min(full_date) + 1 - count(*), 0) FROM dim_date
