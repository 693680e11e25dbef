-- The copied table holds exactly the source rows.
SELECT * FROM staffing_reports
