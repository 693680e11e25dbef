-- A parameterised query.
SELECT * FROM staffing_reports WHERE state_code = 'LM'
