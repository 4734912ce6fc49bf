-- One row per well-formed record and header column.
SELECT file_id, line_no, field_no, header[field_no] AS column_name,
  coalesce(fields[field_no], '') AS field_text
FROM (SELECT *, generate_subscripts(header, 1) AS field_no FROM delivered_records)
WHERE is_well_formed
