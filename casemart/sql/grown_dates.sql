-- The date dimension once the raw feed's unseen days are added.
SELECT *, false AS is_new FROM dim_date
UNION ALL
SELECT (SELECT coalesce(max(date_id), 0) FROM dim_date) + row_number() OVER (ORDER BY min(row_id)),
  full_date, day(full_date), month(full_date), year(full_date), quarter(full_date), true
FROM kept_reports ANTI JOIN dim_date USING (full_date)
GROUP BY full_date
