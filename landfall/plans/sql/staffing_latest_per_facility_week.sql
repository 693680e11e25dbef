-- Latest submission per facility and week.
SELECT facility_id, report_date, report_id, reported_at, staff_total, nurses, physicians, shortage, occupancy_rate
FROM (SELECT *, row_number() OVER (PARTITION BY facility_id, report_date ORDER BY reported_at DESC, report_id DESC) AS rn
      FROM staffing_reports) WHERE rn = 1
