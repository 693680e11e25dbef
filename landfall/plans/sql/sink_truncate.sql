-- The table after its replacement.
SELECT * FROM dock_snapshots WHERE data_file_year = 2024
