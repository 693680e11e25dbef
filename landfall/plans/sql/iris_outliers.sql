-- Samples with implausible measurements.
SELECT sample_id, sepal_length, sepal_width, petal_length, petal_width,
  CASE WHEN coalesce(sepal_length <= 0, false) OR coalesce(sepal_width <= 0, false)
         OR coalesce(petal_length <= 0, false) OR coalesce(petal_width <= 0, false)
       THEN 'non_positive' ELSE 'too_large' END AS reason
FROM iris_samples
WHERE coalesce(sepal_length <= 0 OR sepal_length > 20, false) OR coalesce(sepal_width <= 0 OR sepal_width > 20, false)
   OR coalesce(petal_length <= 0 OR petal_length > 20, false) OR coalesce(petal_width <= 0 OR petal_width > 20, false)
