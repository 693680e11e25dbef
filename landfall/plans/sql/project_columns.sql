-- Three columns.
SELECT report_id, facility_id, state_code FROM staffing_reports
