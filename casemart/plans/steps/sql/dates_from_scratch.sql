SELECT row_number() OVER (ORDER BY full_date) AS date_id, full_date, day(full_date) AS day,
  month(full_date) AS month, year(full_date) AS year, quarter(full_date) AS quarter
FROM staged_reports
GROUP BY full_date
