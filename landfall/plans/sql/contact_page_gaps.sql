-- Pages held and page numbers missing per fetch.
SELECT run_id, count(DISTINCT page_no) AS pages, max(page_no) AS max_page_no,
  max(page_no) - (count(DISTINCT page_no) - count(*) FILTER (WHERE page_no < 1)) AS missing_pages
FROM contact_pages GROUP BY run_id
