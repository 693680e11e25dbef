-- 2024 monthly totals with the change from the month before.
WITH t AS (
  SELECT data_file_month AS month, CAST(sum(total_council_district) AS BIGINT) AS total
  FROM dock_snapshots WHERE data_file_year = 2024 AND data_file_month BETWEEN 1 AND 12 GROUP BY 1
)
SELECT t.month, t.total, p.total AS previous_total, t.total - p.total AS change
FROM t LEFT JOIN t p ON p.month = t.month - 1
