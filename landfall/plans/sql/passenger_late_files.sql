-- Files first landed more than 48 hours after the business date in their name.
WITH f AS (
  SELECT file_name, min(landed_at) AS first_landed_at FROM passenger_lines GROUP BY file_name
), d AS (
  SELECT *, TRY_CAST(try_strptime(regexp_extract(file_name, 'pax_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS business_date FROM f
)
SELECT file_name, business_date, first_landed_at,
  (epoch_us(first_landed_at) - epoch_us(business_date::TIMESTAMP)) / 3600000000.0 AS lag_hours
FROM d
WHERE business_date IS NOT NULL
  AND (epoch_us(first_landed_at) - epoch_us(business_date::TIMESTAMP)) / 3600000000.0 > 48
