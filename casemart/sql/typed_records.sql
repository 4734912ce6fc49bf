-- Each record in the raw feed's schema, with its status.
WITH present AS (
  SELECT *, regexp_full_match(field_text, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') AS is_number
  FROM delivered_fields
  QUALIFY field_no = min(field_no) OVER (PARTITION BY file_id, line_no, column_name)
    AND field_text NOT IN (FROM markers)
)
SELECT file_id, line_no,
  CASE
    WHEN NOT is_well_formed THEN 'malformed'
    WHEN bool_or(column_name IN ('Confirmed', 'Deaths', 'Recovered') AND NOT is_number)
      THEN 'bad_count'
    ELSE 'ok'
  END AS status,
  max(field_text) FILTER (column_name = 'ObservationDate') AS observation_date,
  max(field_text) FILTER (column_name = 'Province/State') AS province_state,
  max(field_text) FILTER (column_name = 'Country/Region') AS country_region,
  (max(field_text) FILTER (column_name = 'Confirmed' AND is_number))::DOUBLE AS confirmed,
  (max(field_text) FILTER (column_name = 'Deaths' AND is_number))::DOUBLE AS deaths,
  (max(field_text) FILTER (column_name = 'Recovered' AND is_number))::DOUBLE AS recovered
FROM delivered_records LEFT JOIN present USING (file_id, line_no)
GROUP BY file_id, line_no, is_well_formed
