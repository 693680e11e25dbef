-- Stations with several records for one data-file month.
SELECT station_id, data_file_year, data_file_month, count(*) AS records,
  min(total_council_district) AS min_total, max(total_council_district) AS max_total,
  coalesce(min(total_council_district) <> max(total_council_district), false) AS conflicting
FROM dock_snapshots WHERE data_file_month IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2
