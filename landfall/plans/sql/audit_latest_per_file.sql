-- Latest audit row per file name.
SELECT file_name, success, error, total, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name
    ORDER BY timestamp DESC NULLS LAST, total DESC, error DESC, success DESC) AS rn
  FROM audit_log)
WHERE rn = 1
