SELECT * FROM staged_reports
