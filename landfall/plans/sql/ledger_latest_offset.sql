-- The ledger's latest row, or (0, NULL).
SELECT coalesce(max(Total_Rows), 0)::BIGINT AS Total_Rows, max(Timestamp) AS Timestamp FROM (
  SELECT Total_Rows, Timestamp FROM extract_ledger WHERE Timestamp IS NOT NULL
  ORDER BY Timestamp DESC, Total_Rows DESC LIMIT 1)
