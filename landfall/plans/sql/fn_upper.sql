-- Upper-cased codes.
SELECT report_id, upper(state_code) AS state FROM staffing_reports
