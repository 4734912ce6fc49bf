-- The newest issue of each location and day, with the number of issues of that day.
SELECT *, count(*) OVER same_day AS versions
FROM dated_issues
WINDOW same_day AS (PARTITION BY province_state, country_region, report_date)
QUALIFY row_number() OVER (same_day ORDER BY received_at DESC, row_id DESC) = 1
