-- Snapshot ids of every data-file month.
SELECT data_file_month AS month, list(snapshot_id ORDER BY snapshot_id) AS members, count(*) AS n
FROM dock_snapshots GROUP BY 1
