SELECT count(*) AS valid_rows FROM kept_reports
