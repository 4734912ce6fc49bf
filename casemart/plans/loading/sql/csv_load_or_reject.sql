WITH records AS (
  SELECT *,
    regexp_full_match(observation_date, '\d{1,2}/\d{1,2}/\d{4}|\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
      AND NOT contains(observation_date, '0000')
      AND try_strptime(observation_date, ['%m/%d/%Y', '%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) IS NOT NULL
      AS is_dated
  FROM typed_records
), complete_headers AS (
  SELECT file_id FROM split_lines
  WHERE line_no = 1 AND list_has_all(
    fields,
    ['ObservationDate', 'Province/State', 'Country/Region', 'Confirmed', 'Deaths', 'Recovered']
  )
), verdicts AS (
  SELECT file_id, count(line_no) AS record_count,
    CASE
      WHEN file_id NOT IN (FROM complete_headers) THEN 'bad_header'
      WHEN bool_or(status = 'malformed') THEN 'malformed'
      WHEN bool_or(status = 'bad_count' AND is_dated) THEN 'bad_count'
      ELSE 'loaded'
    END AS verdict
  FROM (SELECT DISTINCT file_id FROM feed_lines) LEFT JOIN records USING (file_id)
  GROUP BY file_id
)
SELECT verdicts.file_id, verdict AS status, record_count, count(line_no) AS fact_rows,
  count(DISTINCT (coalesce(province_state, 'Unknown'), coalesce(country_region, '')))
    FILTER (line_no IS NOT NULL) AS locations,
  coalesce(sum(confirmed), 0) AS total_confirmed,
  coalesce(sum(deaths), 0) AS total_deaths,
  coalesce(sum(recovered), 0) AS total_recovered
FROM verdicts
LEFT JOIN records ON records.file_id = verdicts.file_id AND verdict = 'loaded' AND is_dated
GROUP BY verdicts.file_id, verdict, record_count
