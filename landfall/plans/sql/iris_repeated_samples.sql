-- Samples that share all measurements and the label with another.
SELECT sample_id, first_sample_id, copies FROM (
  SELECT sample_id, min(sample_id) OVER g AS first_sample_id, count(*) OVER g AS copies
  FROM iris_samples
  WINDOW g AS (PARTITION BY sepal_length, sepal_width, petal_length, petal_width, species))
WHERE copies >= 2
