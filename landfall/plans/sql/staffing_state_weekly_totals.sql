-- Staff totals per state and week over current submissions.
WITH cur AS (
  SELECT *, CASE WHEN regexp_replace(state_code, '^\s+|\s+$', '', 'g') <> '' THEN upper(regexp_replace(state_code, '^\s+|\s+$', '', 'g')) END AS state
  FROM (SELECT *, row_number() OVER (PARTITION BY facility_id, report_date ORDER BY reported_at DESC, report_id DESC) AS rn
        FROM staffing_reports) WHERE rn = 1
)
SELECT state, report_date, count(DISTINCT facility_id) AS facilities, CAST(sum(staff_total) AS BIGINT) AS staff_total,
  CAST(sum(nurses) AS BIGINT) AS nurses, CAST(sum(physicians) AS BIGINT) AS physicians
FROM cur GROUP BY 1, 2
