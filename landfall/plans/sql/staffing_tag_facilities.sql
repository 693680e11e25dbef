-- Reports and facilities per tag.
SELECT tag, count(*) AS reports, count(DISTINCT facility_id) AS facilities FROM (
  SELECT DISTINCT report_id, facility_id, unnest(tags) AS tag FROM staffing_reports)
WHERE tag IS NOT NULL GROUP BY tag
