-- Two appends of the same rows.
SELECT * FROM staffing_reports UNION ALL SELECT * FROM staffing_reports
