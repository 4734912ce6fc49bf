SELECT year(full_date) AS year, quarter(full_date) AS quarter, count(*) AS staged_rows
FROM staged_reports
GROUP BY ALL
