-- Latest audited total per file against a recount of its landed data lines.
WITH latest AS (
  SELECT file_name, total AS audited_total FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name
      ORDER BY timestamp DESC NULLS LAST, total DESC, error DESC, success DESC) AS rn
    FROM audit_log) WHERE rn = 1
), recount AS (
  SELECT file_name, count(*) AS recounted_total FROM (
    SELECT DISTINCT file_name, landed_at, line_no FROM passenger_lines WHERE line_no > 1)
  GROUP BY file_name
)
SELECT file_name, audited_total, recounted_total, audited_total - recounted_total AS difference
FROM latest JOIN recount USING (file_name)
