-- Per fetch: pages, bad pages, records and whether they add up.
WITH pv AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.records') = 'ARRAY', false) ELSE false END AS valid
  FROM contact_pages
), recs AS (
  SELECT page_id, run_id, page_no, fetched_at, pos,
    json_extract_string(r, '$.Id') AS Id, json_extract_string(r, '$.Name') AS Name,
    json_extract_string(r, '$.Email') AS Email, json_extract_string(r, '$.Level__c') AS Level__c,
    json_extract_string(r, '$.Title') AS Title
  FROM (SELECT *, json_extract(body, '$.records[' || pos || ']') AS r FROM (
    SELECT *, unnest(range(CAST(json_array_length(body, '$.records') AS BIGINT))) AS pos FROM pv WHERE valid))
), latest AS (
  SELECT * FROM recs WHERE run_id = (SELECT max(run_id) FROM contact_pages)
), per_run AS (
  SELECT run_id, Id, Name, Email, Level__c, Title FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, Id ORDER BY page_id DESC, pos DESC) AS rn FROM recs)
  WHERE rn = 1
), pages AS (
  SELECT run_id, valid,
    CASE WHEN valid THEN CAST(json_array_length(body, '$.records') AS BIGINT) END AS records,
    CASE WHEN valid AND json_type(body, '$.done') = 'BOOLEAN' THEN CAST(json_extract(body, '$.done') AS BOOLEAN) END AS done,
    CASE WHEN valid AND json_type(body, '$.totalSize') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.totalSize') AS BIGINT) END AS total_size
  FROM pv
)
SELECT run_id, count(*) AS pages, count(*) FILTER (WHERE NOT valid) AS bad_pages,
  CAST(coalesce(sum(records) FILTER (WHERE valid), 0) AS BIGINT) AS records,
  max(total_size) FILTER (WHERE valid) AS total_size,
  count(*) FILTER (WHERE NOT valid) = 0 AND coalesce(bool_or(done) FILTER (WHERE valid), false)
    AND coalesce(coalesce(sum(records) FILTER (WHERE valid), 0) = max(total_size) FILTER (WHERE valid), false) AS complete
FROM pages GROUP BY run_id
