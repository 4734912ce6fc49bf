SELECT observation_date, count(*) AS raw_rows, full_date FROM dated_feed GROUP BY ALL
