SELECT row_id, full_date FROM kept_reports
