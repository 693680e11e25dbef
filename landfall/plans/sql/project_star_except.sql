-- Every column but one.
SELECT * EXCLUDE (loaded_at) FROM iris_samples
