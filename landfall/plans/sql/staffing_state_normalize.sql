-- Normalised state code of every report.
SELECT report_id, CASE WHEN regexp_replace(state_code, '^\s+|\s+$', '', 'g') <> ''
  THEN upper(regexp_replace(state_code, '^\s+|\s+$', '', 'g')) END AS state
FROM staffing_reports
