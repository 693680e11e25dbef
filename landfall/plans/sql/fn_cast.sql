-- Load times survive a text round trip.
SELECT sample_id, loaded_at FROM iris_samples
