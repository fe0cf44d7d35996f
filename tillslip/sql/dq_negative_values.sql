SELECT 'Invalid Numeric Values' AS test, count(*) AS count
FROM fct_receipts
WHERE total_spent < 0 OR purchased_item_count < 0 OR points_earned < 0
