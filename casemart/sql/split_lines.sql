-- Each non-empty line with its unquoted fields, which are null if its quoting is broken.
SELECT file_id, line_no,
  CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
    if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
    FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
  ] END AS fields
FROM (
  SELECT *, if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text
  FROM feed_lines
)
WHERE text <> ''
