-- Audit rows and summed counts per UTC day.
SELECT CAST(timestamp AS DATE) AS day, count(*) AS audit_rows, count(DISTINCT file_name) AS files,
  CAST(sum(success) AS BIGINT) AS success, CAST(sum(error) AS BIGINT) AS error,
  CAST(sum(total) AS BIGINT) AS total,
  CASE WHEN sum(total) <> 0 THEN sum(error) / sum(total) END AS error_rate
FROM audit_log GROUP BY 1
