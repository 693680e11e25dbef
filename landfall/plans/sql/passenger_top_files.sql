-- The ten files with the most data lines.
WITH c AS (
  SELECT file_name, count(*) AS data_lines FROM (
    SELECT DISTINCT file_name, landed_at, line_no FROM passenger_lines WHERE line_no > 1)
  GROUP BY file_name
)
SELECT CAST(row_number() OVER (ORDER BY data_lines DESC, file_name) AS BIGINT) AS rank, file_name, data_lines
FROM c ORDER BY data_lines DESC, file_name LIMIT 10
