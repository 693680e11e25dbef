-- The region property and the rows of a table in the new database.
SELECT 'US' AS region, count(*) AS n FROM dock_snapshots
