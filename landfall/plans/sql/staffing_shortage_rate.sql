-- Share of current reports declaring a shortage per state.
WITH cur AS (
  SELECT *, CASE WHEN regexp_replace(state_code, '^\s+|\s+$', '', 'g') <> '' THEN upper(regexp_replace(state_code, '^\s+|\s+$', '', 'g')) END AS state
  FROM (SELECT *, row_number() OVER (PARTITION BY facility_id, report_date ORDER BY reported_at DESC, report_id DESC) AS rn
        FROM staffing_reports) WHERE rn = 1
)
SELECT state, count(*) AS reports, count(*) FILTER (WHERE shortage) AS shortage_reports,
  count(*) FILTER (WHERE shortage IS NULL) AS unknown,
  CASE WHEN count(*) - count(*) FILTER (WHERE shortage IS NULL) <> 0
       THEN (count(*) FILTER (WHERE shortage)) / (count(*) - count(*) FILTER (WHERE shortage IS NULL)) END AS rate
FROM cur GROUP BY 1
