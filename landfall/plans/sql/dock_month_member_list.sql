-- Every dock record's place among its month's records.
SELECT data_file_month AS month,
  row_number() OVER (PARTITION BY data_file_month ORDER BY snapshot_id) AS position, snapshot_id,
  count(*) OVER (PARTITION BY data_file_month) AS n
FROM dock_snapshots
