-- Dock totals per data-file month.
SELECT data_file_month AS Month, CAST(sum(total_council_district) AS BIGINT) AS Total_number_of_docks
FROM dock_snapshots GROUP BY 1
