-- Each row stamped with the run time.
SELECT sample_id, TIMESTAMPTZ '2024-02-01 00:00:00+00' AS run_ts FROM iris_samples
