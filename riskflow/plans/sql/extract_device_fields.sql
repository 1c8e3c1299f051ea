SELECT * FROM parsed_reports
