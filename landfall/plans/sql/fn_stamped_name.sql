-- Archive names per delivery.
SELECT DISTINCT file_name, landed_at,
  'archive/' || regexp_replace(split_part(file_name, '/', -1), '\.csv$', '') || '_' || strftime(landed_at, '%Y%m%d_%H%M%S') || '.csv' AS path
FROM passenger_lines
