-- All rows counted.
SELECT count(*) AS total_rows FROM passenger_lines
