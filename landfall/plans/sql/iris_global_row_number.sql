-- Position of every sample in sample_id order.
SELECT sample_id, row_number() OVER (ORDER BY sample_id) AS rn FROM iris_samples
