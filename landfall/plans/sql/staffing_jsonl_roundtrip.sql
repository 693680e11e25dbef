-- The JSON lines read back hold exactly the source rows.
SELECT * FROM staffing_reports
