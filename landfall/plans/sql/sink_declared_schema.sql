-- Rows conformed to the declared schema.
SELECT sample_id, species, petal_length, CAST(NULL AS VARCHAR) AS note FROM iris_samples
