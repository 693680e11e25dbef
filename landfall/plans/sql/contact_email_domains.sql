-- Contacts and emails per domain in the latest fetch.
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
), e AS (SELECT Id, nullif(lower(regexp_replace(Email, '^\s+|\s+$', '', 'g')), '') AS email FROM latest)
SELECT split_part(email, '@', -1) AS domain, count(DISTINCT Id) AS contacts, count(DISTINCT email) AS emails
FROM e WHERE email LIKE '%@%' GROUP BY 1
