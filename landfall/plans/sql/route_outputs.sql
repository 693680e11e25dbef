-- Rows of the main output and of the audit side output.
SELECT 'main' AS tag, count(*) AS n FROM (
  SELECT DISTINCT file_name, landed_at, line_no, line FROM passenger_lines WHERE line_no > 1) d
WHERE len(string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',')) >= 3
  AND regexp_full_match(trim(string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',')[1], ' ' || chr(9)), '[+-]?[0-9]+')
  AND TRY_CAST(trim(string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',')[1], ' ' || chr(9)) AS BIGINT) IS NOT NULL
  AND regexp_full_match(trim(string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',')[3], ' ' || chr(9)), '[+-]?[0-9]+')
  AND TRY_CAST(trim(string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',')[3], ' ' || chr(9)) AS BIGINT) IS NOT NULL
UNION ALL SELECT 'audit', count(DISTINCT file_name) FROM passenger_lines
