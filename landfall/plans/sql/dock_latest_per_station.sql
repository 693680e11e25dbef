-- Most recently modified record per station.
SELECT station_id, snapshot_id, station_name, council_district, number_of_docks,
  total_council_district, data_file_month, data_file_year, status, modified_at
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY modified_at DESC, snapshot_id DESC) AS rn
      FROM dock_snapshots) WHERE rn = 1
