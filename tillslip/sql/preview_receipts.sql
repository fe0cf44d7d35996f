, head AS (
  SELECT 'head' AS position, receipt_id, user_id, date_scanned, rewards_receipt_status, total_spent
  FROM fct_receipts ORDER BY receipt_id LIMIT 5),
tail AS (
  SELECT 'tail' AS position, receipt_id, user_id, date_scanned, rewards_receipt_status, total_spent
  FROM fct_receipts ORDER BY receipt_id DESC LIMIT 5)
SELECT * FROM head UNION ALL SELECT * FROM tail
