WITH rejected AS (
  SELECT * EXCLUDE (full_date), trim(observation_date, ' ') AS trimmed
  FROM dated_feed WHERE full_date IS NULL
), forms (position, form, pattern) AS (
  VALUES
    (1, 'padded', '\d{1,2}/\d{1,2}/\d{4}|\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?'),
    (2, 'short_year', '\d{1,2}/\d{1,2}/\d\d'),
    (3, 'iso_time', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d'),
    (4, 'day_first', '\d{1,2}/\d{1,2}/\d{4}')
), readings AS (
  SELECT row_id, form, position,
    CASE form
      WHEN 'padded' THEN try_strptime(trimmed, ['%m/%d/%Y', '%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])
      WHEN 'short_year' THEN try_strptime(trimmed[:-3] || '20' || trimmed[-2:], '%m/%d/%Y')
      WHEN 'iso_time' THEN try_strptime(trimmed, '%Y-%m-%dT%H:%M:%S')
      ELSE try_strptime(trimmed, '%d/%m/%Y')
    END::DATE AS full_date
  FROM rejected JOIN forms ON regexp_full_match(trimmed, pattern) AND NOT contains(trimmed, '0000')
), rescued AS (
  SELECT row_id, form AS outcome, full_date,
    coalesce(province_state, 'Unknown') AS province_state,
    coalesce(country_region, '') AS country_region,
    coalesce(confirmed, 0) AS confirmed, coalesce(deaths, 0) AS deaths,
    coalesce(recovered, 0) AS recovered
  FROM rejected JOIN readings USING (row_id)
  WHERE full_date IS NOT NULL
  QUALIFY position = min(position) OVER (PARTITION BY row_id)
), locations AS (
  SELECT location_id, province_state, country_region FROM dim_location
  UNION ALL
  SELECT (SELECT coalesce(max(location_id), 0) FROM dim_location)
      + row_number() OVER (ORDER BY min(row_id)),
    province_state, country_region
  FROM rescued ANTI JOIN dim_location USING (province_state, country_region)
  GROUP BY province_state, country_region
), days AS (
  SELECT date_id, full_date FROM dim_date
  UNION ALL
  SELECT (SELECT coalesce(max(date_id), 0) FROM dim_date)
      + row_number() OVER (ORDER BY min(row_id)),
    full_date
  FROM rescued ANTI JOIN dim_date USING (full_date)
  GROUP BY full_date
)
SELECT row_id, outcome, full_date, location_id, date_id, confirmed, deaths, recovered
FROM rescued JOIN locations USING (province_state, country_region) JOIN days USING (full_date)
UNION ALL BY NAME
SELECT row_id,
  CASE
    WHEN observation_date = '0' THEN 'sentinel'
    WHEN observation_date IS NULL OR observation_date IN (FROM markers) THEN 'missing_date'
    ELSE 'invalid_date'
  END AS outcome
FROM rejected ANTI JOIN rescued USING (row_id)
