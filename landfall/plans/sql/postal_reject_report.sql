-- Rejected postal files with their malformed lines.
WITH d AS (
  SELECT DISTINCT file_name, line_no, line FROM postal_lines
), data AS (
  SELECT *, length(regexp_replace(line, '"([^"]|"")*"', 'Q', 'g')) - length(replace(regexp_replace(line, '"([^"]|"")*"', 'Q', 'g'), ',', '')) + 1 AS n_fields,
    regexp_extract(line, '^("(?:[^"]|"")*"|[^,]*),(.*)$', 1) AS f1,
    regexp_extract(line, '^("(?:[^"]|"")*"|[^,]*),(.*)$', 2) AS f2
  FROM d WHERE line_no > 1 AND line <> ''
)
SELECT file_name, count(*) AS bad_lines, min(line_no) AS first_bad_line_no, CAST(arg_min(n_fields, line_no) AS BIGINT) AS first_bad_fields
FROM data WHERE n_fields <> 2 GROUP BY file_name
