-- A per-record function: station names reversed.
SELECT snapshot_id, reverse(station_name) AS mapped FROM dock_snapshots
