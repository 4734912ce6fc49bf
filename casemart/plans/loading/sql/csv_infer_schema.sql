WITH header_columns AS (
  SELECT file_id, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS column_name
  FROM split_lines WHERE line_no = 1
), cells AS (
  SELECT file_id, field_no, line_no, if(field_text IN (FROM markers), NULL, field_text) AS value
  FROM delivered_fields
)
SELECT file_id, field_no, column_name,
  CASE
    WHEN count(value) = 0 THEN 'empty'
    WHEN bool_and(regexp_full_match(value, '[+-]?\d+')) THEN 'integer'
    WHEN bool_and(regexp_full_match(value, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')) THEN 'double'
    ELSE 'text'
  END AS inferred_type,
  count(value) AS present_values,
  count(line_no) - count(value) AS missing_values
FROM header_columns LEFT JOIN cells USING (file_id, field_no)
GROUP BY file_id, field_no, column_name
