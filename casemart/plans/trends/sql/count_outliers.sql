SELECT location_id, full_date, confirmed,
  median(confirmed) OVER around AS local_median, mad(confirmed) OVER around AS local_mad
FROM daily_confirmed
WINDOW around AS (
  PARTITION BY location_id ORDER BY full_date
  RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS FOLLOWING
)
QUALIFY count(*) OVER around >= 7 AND abs(confirmed - local_median) > 6 * greatest(local_mad, 1)
