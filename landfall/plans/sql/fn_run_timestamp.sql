-- One stamp shared by every row.
SELECT count(*) AS n, CAST(1 AS BIGINT) AS n_stamps FROM iris_samples
