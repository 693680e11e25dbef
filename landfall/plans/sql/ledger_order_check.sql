-- Ledger rows whose total is below the previous row's.
SELECT Timestamp, Total_Rows, previous_total FROM (
  SELECT *, lag(Total_Rows) OVER (ORDER BY Timestamp, Total_Rows) AS previous_total
  FROM (SELECT DISTINCT Timestamp, Total_Rows FROM extract_ledger WHERE Timestamp IS NOT NULL))
WHERE Total_Rows < previous_total
