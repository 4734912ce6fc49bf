SELECT received_at::DATE AS received_date,
  count(*) AS raw_rows,
  count(full_date) AS valid_rows,
  count(full_date) FILTER (province_state IS NULL) AS missing_province,
  count(full_date) FILTER (country_region IS NULL) AS missing_country,
  count(full_date) FILTER (confirmed IS NULL OR deaths IS NULL OR recovered IS NULL)
    AS missing_counts,
  count(full_date) FILTER (confirmed < 0 OR deaths < 0 OR recovered < 0) AS negative_counts,
  coalesce(sum(confirmed) FILTER (full_date IS NOT NULL), 0) AS kept_confirmed,
  coalesce(sum(confirmed) FILTER (full_date IS NULL), 0) AS dropped_confirmed
FROM dated_feed
GROUP BY ALL
