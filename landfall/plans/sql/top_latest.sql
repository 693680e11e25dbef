-- The latest dock record.
SELECT * FROM dock_snapshots ORDER BY modified_at DESC, snapshot_id DESC LIMIT 1
