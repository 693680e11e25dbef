-- Lower median of dock counts per station.
SELECT station_id, count(*) AS records,
  CAST(quantile_disc(number_of_docks, 0.5) AS BIGINT) AS median_docks
FROM dock_snapshots GROUP BY 1
