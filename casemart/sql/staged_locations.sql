-- The members that loading the staged rows adds to the location dimension.
SELECT (SELECT coalesce(max(location_id), 0) FROM dim_location)
    + row_number() OVER (ORDER BY province_state, country_region) AS location_id,
  province_state, country_region
FROM staged_reports ANTI JOIN dim_location USING (province_state, country_region)
GROUP BY province_state, country_region
