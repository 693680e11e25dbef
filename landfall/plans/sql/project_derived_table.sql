-- Filter on a column added in a subquery.
SELECT * FROM (SELECT report_id, report_date, month(report_date) AS m FROM staffing_reports) WHERE m > 10
