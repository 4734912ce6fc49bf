SELECT file_id, line_no, field_no, column_name, field_text FROM delivered_fields
