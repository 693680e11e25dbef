-- The exported CSV folder reads back as exactly the source rows.
SELECT * FROM iris_samples
