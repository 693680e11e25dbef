-- Two renamed columns.
SELECT station_id AS id, station_name AS name FROM dock_snapshots
