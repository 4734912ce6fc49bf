-- Each record with its file's header.
SELECT record.*, head.fields AS header,
  coalesce(len(record.fields) <= len(head.fields), false) AS is_well_formed
FROM split_lines AS record
LEFT JOIN (FROM split_lines WHERE line_no = 1) AS head USING (file_id)
WHERE record.line_no <> 1
