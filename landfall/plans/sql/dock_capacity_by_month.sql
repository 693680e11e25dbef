-- Stations and docks per month and status, by each station's last record up to that month.
WITH r AS (
  SELECT *, data_file_year * 12 + data_file_month - 1 AS m,
    nullif(lower(trim(status, ' ' || chr(9) || chr(10) || chr(13))), '') AS st
  FROM dock_snapshots WHERE data_file_month BETWEEN 1 AND 12
), months AS (
  SELECT DISTINCT m, data_file_year AS year, data_file_month AS month FROM r
), held AS (
  SELECT months.*, r.st, r.number_of_docks, row_number() OVER (
    PARTITION BY months.m, r.station_id ORDER BY r.m DESC, r.modified_at DESC, r.snapshot_id DESC) AS rn
  FROM months JOIN r ON r.m <= months.m
)
SELECT year, month, st AS status, count(*) AS stations, CAST(sum(number_of_docks) AS BIGINT) AS docks
FROM held WHERE rn = 1 GROUP BY ALL
