-- Submissions two weeks or more after their week began.
SELECT * FROM (
  SELECT report_id, facility_id, report_date, reported_at,
    CAST(floor((epoch_us(reported_at) - epoch_us(report_date::TIMESTAMP)) / 86400000000.0) AS BIGINT) AS days_late
  FROM staffing_reports) WHERE days_late >= 14
