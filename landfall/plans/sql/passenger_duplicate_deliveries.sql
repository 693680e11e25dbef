-- Files delivered twice or more, and whether the deliveries hold the same lines.
WITH pairs AS (
  SELECT DISTINCT file_name, landed_at, line_no, line FROM passenger_lines
), sets AS (
  SELECT file_name, landed_at, list(line_no::VARCHAR || chr(1) || line ORDER BY line_no, line) AS content
  FROM pairs GROUP BY file_name, landed_at
)
SELECT file_name, count(*) AS deliveries, min(landed_at) AS first_landed_at,
  max(landed_at) AS last_landed_at, count(DISTINCT content) = 1 AS same_content
FROM sets GROUP BY file_name HAVING count(*) >= 2
