-- Stretches of consecutive months with one status and dock count per station.
WITH r AS (
  SELECT *, data_file_year * 12 + data_file_month - 1 AS m,
    nullif(lower(trim(status, ' ' || chr(9) || chr(10) || chr(13))), '') AS st,
    row_number() OVER (PARTITION BY station_id, data_file_year, data_file_month
                       ORDER BY modified_at DESC, snapshot_id DESC) AS rn
  FROM dock_snapshots WHERE data_file_month BETWEEN 1 AND 12
), g AS (
  SELECT *, m - row_number() OVER (PARTITION BY station_id, st, number_of_docks ORDER BY m) AS run
  FROM r WHERE rn = 1
)
SELECT station_id, min(m) // 12 AS from_year, min(m) % 12 + 1 AS from_month,
  max(m) // 12 AS to_year, max(m) % 12 + 1 AS to_month, count(*) AS months, st AS status, number_of_docks
FROM g GROUP BY station_id, st, number_of_docks, run
