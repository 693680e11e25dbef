-- Weekly totals over the submissions known at each month's end.
WITH a AS (
  SELECT DISTINCT CAST(date_trunc('month', reported_at AT TIME ZONE 'UTC') + INTERVAL 1 MONTH AS DATE) AS as_of
  FROM staffing_reports
), k AS (
  SELECT a.as_of, s.*, row_number() OVER (PARTITION BY as_of, report_date, facility_id
                                          ORDER BY reported_at DESC, report_id DESC) AS rn
  FROM a JOIN staffing_reports s ON s.reported_at AT TIME ZONE 'UTC' < a.as_of
)
SELECT as_of, report_date, count(*) AS facilities, CAST(sum(staff_total) AS BIGINT) AS staff_total,
  CAST(sum(nurses) AS BIGINT) AS nurses, CAST(sum(physicians) AS BIGINT) AS physicians
FROM k WHERE rn = 1 GROUP BY as_of, report_date
