-- Contacts that differ between the last two fetches.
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
  SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev_run_id FROM (SELECT DISTINCT run_id FROM contact_pages)
)
, new AS (
  SELECT * FROM per_run WHERE run_id = (SELECT max(run_id) FROM contact_pages)
), old AS (
  SELECT * FROM per_run WHERE run_id = (SELECT max(prev_run_id) FROM runs)
)
SELECT coalesce(n.Id, o.Id) AS Id, CASE WHEN n.run_id IS NULL THEN o.Name ELSE n.Name END AS Name,
  CASE WHEN n.run_id IS NULL THEN o.Email ELSE n.Email END AS Email,
  CASE WHEN n.run_id IS NULL THEN o.Level__c ELSE n.Level__c END AS Level__c,
  CASE WHEN n.run_id IS NULL THEN o.Title ELSE n.Title END AS Title,
  CASE WHEN o.run_id IS NULL THEN 'insert' WHEN n.run_id IS NULL THEN 'delete' ELSE 'update' END AS change
FROM new n FULL OUTER JOIN old o ON n.Id = o.Id
WHERE o.run_id IS NULL OR n.run_id IS NULL
  OR (n.Name, n.Email, n.Level__c, n.Title) IS DISTINCT FROM (o.Name, o.Email, o.Level__c, o.Title)
