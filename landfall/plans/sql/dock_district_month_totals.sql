-- Records and docks per year, month and council district.
SELECT data_file_year, data_file_month, council_district, count(*) AS records,
  CAST(sum(total_council_district) AS BIGINT) AS docks
FROM dock_snapshots GROUP BY 1, 2, 3
