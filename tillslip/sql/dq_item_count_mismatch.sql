, quantities AS (
  SELECT receipt_id, sum(quantity_purchased) AS quantity FROM fct_items GROUP BY receipt_id)
SELECT 'Receipts with Item Count Mismatch' AS test, count(*) AS count
FROM fct_receipts r JOIN quantities q ON r.receipt_id = q.receipt_id
WHERE r.purchased_item_count <> q.quantity
