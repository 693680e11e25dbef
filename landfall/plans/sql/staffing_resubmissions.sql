-- Facility weeks reported more than once.
SELECT facility_id, report_date, count(*) AS submissions, min(reported_at) AS first_reported_at,
  max(reported_at) AS last_reported_at
FROM staffing_reports GROUP BY 1, 2 HAVING count(*) >= 2
