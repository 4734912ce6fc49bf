-- The issues of running totals that name their day.
SELECT * REPLACE (
  coalesce(province_state, 'Unknown') AS province_state,
  coalesce(country_region, '') AS country_region
)
FROM cumulative_feed
WHERE report_date IS NOT NULL
