-- Records of every valid contact page.
WITH pv AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.records') = 'ARRAY', false) ELSE false END AS valid
  FROM contact_pages
)
SELECT page_id, pos, json_extract_string(r, '$.Id') AS Id, json_extract_string(r, '$.Level__c') AS Level__c
FROM (SELECT *, json_extract(body, '$.records[' || pos || ']') AS r FROM (
  SELECT *, unnest(range(CAST(json_array_length(body, '$.records') AS BIGINT))) AS pos FROM pv WHERE valid))
