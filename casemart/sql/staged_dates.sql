-- The keys and days that loading the staged rows adds to the date dimension.
SELECT (SELECT coalesce(max(date_id), 0) FROM dim_date) + row_number() OVER (ORDER BY full_date)
    AS date_id,
  full_date
FROM staged_reports ANTI JOIN dim_date USING (full_date)
GROUP BY full_date
