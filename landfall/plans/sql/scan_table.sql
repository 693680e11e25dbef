-- The dock table scanned by name.
SELECT * FROM dock_snapshots
