-- Samples loaded after the ledger's latest timestamp.
SELECT sample_id, loaded_at FROM iris_samples
WHERE loaded_at > (SELECT Timestamp FROM extract_ledger WHERE Timestamp IS NOT NULL ORDER BY Timestamp DESC, Total_Rows DESC LIMIT 1)
