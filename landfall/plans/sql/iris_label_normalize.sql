-- Canonical species of every sample.
SELECT sample_id, species AS species_raw, CASE WHEN regexp_replace(species, '^\s+|\s+$', '', 'g') <> '' THEN regexp_replace(lower(regexp_replace(species, '^\s+|\s+$', '', 'g')), '^iris-', '') END AS species FROM iris_samples
