-- A closing count per file name.
SELECT file_name, count(*) AS total FROM passenger_lines GROUP BY file_name
