-- Raw label spellings with their counts and canonical species.
SELECT species AS species_raw, count(*) AS samples,
  CASE WHEN regexp_replace(species, '^\s+|\s+$', '', 'g') <> ''
       THEN regexp_replace(lower(regexp_replace(species, '^\s+|\s+$', '', 'g')), '^iris-', '') END AS species
FROM iris_samples GROUP BY species
