SELECT 'Orphaned Items' AS test, count(*) AS count
FROM fct_items i
WHERE i.receipt_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM fct_receipts r WHERE r.receipt_id = i.receipt_id)
