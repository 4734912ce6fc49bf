WITH facts AS (
  SELECT province_state, country_region, full_date, confirmed, deaths, recovered FROM flat_facts
  UNION ALL
  SELECT province_state, country_region, full_date, confirmed, deaths, recovered FROM kept_reports
)
SELECT location_id, date_id, province_state, country_region, full_date, count(*) AS fact_rows,
  sum(confirmed) AS total_confirmed, sum(deaths) AS total_deaths, sum(recovered) AS total_recovered
FROM facts
JOIN grown_locations USING (province_state, country_region)
JOIN grown_dates USING (full_date)
GROUP BY ALL
