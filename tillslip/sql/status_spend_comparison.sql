, spend AS (
  SELECT rewards_receipt_status,
         sum(purchased_item_count) AS items,
         sum(CAST(total_spent * 100 AS HUGEINT)) AS cents,
         count(total_spent) AS n
  FROM fct_receipts
  WHERE rewards_receipt_status IN ('ACCEPTED', 'REJECTED')
  GROUP BY rewards_receipt_status),
rounded AS (
  -- mean in cents, rounded half away from zero with integer arithmetic
  SELECT rewards_receipt_status, items, n,
         CASE WHEN n > 0 THEN sign(cents) * ((abs(cents) * 2 + n) // (2 * n)) END AS mean_cents
  FROM spend)
SELECT rewards_receipt_status, CAST(items AS BIGINT) AS total_items_purchased,
       CASE WHEN mean_cents IS NOT NULL THEN
         '$' || CASE WHEN mean_cents < 0 THEN '-' ELSE '' END
             || CAST(abs(mean_cents) // 100 AS VARCHAR) || '.'
             || lpad(CAST(abs(mean_cents) % 100 AS VARCHAR), 2, '0') END AS avg_spend
FROM rounded
