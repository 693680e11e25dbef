-- Samples repeating the same measurements and label.
SELECT min(sample_id) AS first_sample_id, count(*) AS copies, list(sample_id ORDER BY sample_id) AS sample_ids
FROM iris_samples GROUP BY sepal_length, sepal_width, petal_length, petal_width, species
HAVING count(*) >= 2
