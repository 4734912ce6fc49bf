SELECT full_date, sum(confirmed) AS total_confirmed FROM daily_confirmed GROUP BY ALL ORDER BY ALL
