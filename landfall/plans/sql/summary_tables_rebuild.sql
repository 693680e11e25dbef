-- Totals per group of three source tables.
SELECT 'docks_by_district' AS summary, CAST(council_district AS VARCHAR) AS group_value,
  CAST(sum(number_of_docks) AS BIGINT) AS total FROM dock_snapshots GROUP BY council_district
UNION ALL
SELECT 'nurses_by_week', CAST(report_date AS VARCHAR), CAST(sum(nurses) AS BIGINT)
FROM staffing_reports GROUP BY report_date
UNION ALL
SELECT 'errors_by_file', file_name, CAST(sum(error) AS BIGINT) FROM audit_log GROUP BY file_name
