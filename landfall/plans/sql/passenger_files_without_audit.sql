-- Landed files that no audit row names.
SELECT file_name, count(DISTINCT landed_at) AS deliveries,
  count(DISTINCT (landed_at, line_no)) FILTER (WHERE line_no > 1) AS data_lines
FROM passenger_lines
WHERE file_name NOT IN (SELECT file_name FROM audit_log)
GROUP BY file_name
