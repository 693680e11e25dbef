-- Rows strictly above a bound.
SELECT * FROM dock_snapshots WHERE total_council_district > 50
