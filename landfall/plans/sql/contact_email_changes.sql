-- Contacts whose normalised email differs from the previous fetch.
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
), runs AS (
  SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev FROM (SELECT DISTINCT run_id FROM contact_pages)
), e AS (
  SELECT run_id, Id, nullif(lower(trim(Email, ' ' || chr(9) || chr(10) || chr(13))), '') AS email
  FROM per_run WHERE Id IS NOT NULL
)
SELECT n.run_id, n.Id,
  CASE WHEN contains(o.email, '@') THEN string_split(o.email, '@')[-1] END AS old_domain,
  CASE WHEN contains(n.email, '@') THEN string_split(n.email, '@')[-1] END AS new_domain
FROM e n JOIN runs r ON r.run_id = n.run_id JOIN e o ON o.run_id = r.prev AND o.Id = n.Id
WHERE o.email IS DISTINCT FROM n.email
