-- Contacts added, removed and changed per fetch.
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
), cur AS (
  SELECT run_id, Id, (Name, Email, Level__c, Title) AS v FROM per_run
), prev AS (
  SELECT r.run_id, p.Id, (p.Name, p.Email, p.Level__c, p.Title) AS pv FROM per_run p JOIN runs r ON r.prev_run_id = p.run_id
), both_ AS (
  SELECT coalesce(cur.run_id, prev.run_id) AS run_id, cur.v, prev.pv, cur.Id AS cid, prev.Id AS pid
  FROM cur FULL OUTER JOIN prev ON cur.run_id = prev.run_id AND cur.Id = prev.Id
)
SELECT runs.run_id,
  count(cid) AS contacts,
  count(*) FILTER (WHERE cid IS NOT NULL AND pid IS NULL) AS added,
  count(*) FILTER (WHERE cid IS NULL AND pid IS NOT NULL) AS removed,
  count(*) FILTER (WHERE cid IS NOT NULL AND pid IS NOT NULL AND v IS DISTINCT FROM pv) AS changed
FROM runs LEFT JOIN both_ USING (run_id) GROUP BY runs.run_id
