SELECT full_date, count(*) AS staged_rows FROM staged_reports GROUP BY ALL
