-- Count and mean measurements per canonical species.
SELECT species, count(*) AS n, avg(sepal_length) AS mean_sepal_length, avg(sepal_width) AS mean_sepal_width,
  avg(petal_length) AS mean_petal_length, avg(petal_width) AS mean_petal_width
FROM (SELECT * EXCLUDE (species), CASE WHEN regexp_replace(species, '^\s+|\s+$', '', 'g') <> '' THEN regexp_replace(lower(regexp_replace(species, '^\s+|\s+$', '', 'g')), '^iris-', '') END AS species FROM iris_samples)
WHERE species IS NOT NULL GROUP BY species
