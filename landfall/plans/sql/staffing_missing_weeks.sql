-- Facilities with a week missing between their first and last reported week.
WITH w AS (
  SELECT facility_id, CAST(date_trunc('week', report_date) AS DATE) AS week FROM staffing_reports
), f AS (
  SELECT facility_id, min(week) AS first_week, max(week) AS last_week,
    count(DISTINCT week) AS reported_weeks FROM w GROUP BY facility_id
)
SELECT *, (last_week - first_week) // 7 + 1 - reported_weeks AS missing_weeks
FROM f WHERE (last_week - first_week) // 7 + 1 > reported_weeks
