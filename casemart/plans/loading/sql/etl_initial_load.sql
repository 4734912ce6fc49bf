WITH sighted AS (
  SELECT *,
    min(row_id) OVER (PARTITION BY province_state, country_region) AS location_seen,
    min(row_id) OVER (PARTITION BY full_date) AS date_seen
  FROM kept_reports
)
SELECT dense_rank() OVER (ORDER BY location_seen) AS location_id,
  dense_rank() OVER (ORDER BY date_seen) AS date_id,
  province_state, country_region, full_date,
  day(full_date) AS day, month(full_date) AS month, year(full_date) AS year,
  quarter(full_date) AS quarter,
  confirmed, deaths, recovered, 0 AS suspected
FROM sighted
