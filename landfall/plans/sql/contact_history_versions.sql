-- Stretches of consecutive fetches with unchanged contact values.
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
  SELECT run_id, row_number() OVER (ORDER BY run_id) AS idx FROM (SELECT DISTINCT run_id FROM contact_pages)
), x AS (
  SELECT p.*, r.idx, (Name, Email, Level__c, Title) AS v FROM per_run p JOIN runs r USING (run_id)
), s AS (
  SELECT *, CASE WHEN lag(idx) OVER w = idx - 1 AND lag(v) OVER w IS NOT DISTINCT FROM v THEN 0 ELSE 1 END AS new_
  FROM x WINDOW w AS (PARTITION BY Id ORDER BY idx)
), g AS (
  SELECT *, sum(new_) OVER (PARTITION BY Id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS ver FROM s
)
SELECT Id, any_value(Name) AS Name, any_value(Email) AS Email, any_value(Level__c) AS Level__c, any_value(Title) AS Title,
  min(run_id) AS first_run_id, max(run_id) AS last_run_id,
  max(run_id) = (SELECT max(run_id) FROM contact_pages) AS is_current
FROM g GROUP BY Id, ver
