-- Load time rendered three ways in UTC.
SELECT sample_id, strftime(loaded_at, '%Y-%m-%dT%H:%M:%S.%f') AS iso,
  strftime(loaded_at, '%Y-%m-%d %H:%M:%S.%f') AS spaced, strftime(loaded_at, '%Y%m%d_%H%M%S') AS compact
FROM iris_samples
