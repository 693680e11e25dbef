-- Samples loaded per UTC day.
SELECT CAST(loaded_at AS DATE) AS day, count(*) AS samples,
  count(*) FILTER (WHERE regexp_replace(species, '^\s+|\s+$', '', 'g') <> '') AS labeled,
  min(sample_id) AS first_sample_id, max(sample_id) AS last_sample_id
FROM iris_samples GROUP BY 1
