SELECT DISTINCT full_date, day(full_date) AS day, month(full_date) AS month, year(full_date) AS year
FROM staged_reports
