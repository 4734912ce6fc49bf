-- The location dimension once the raw feed's unseen locations are added.
SELECT *, false AS is_new FROM dim_location
UNION ALL
SELECT (SELECT coalesce(max(location_id), 0) FROM dim_location)
    + row_number() OVER (ORDER BY min(row_id)),
  province_state, country_region, true
FROM kept_reports ANTI JOIN dim_location USING (province_state, country_region)
GROUP BY province_state, country_region
