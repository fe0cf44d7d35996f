SELECT 'Orphaned Receipts' AS test, count(*) AS count
FROM fct_receipts r
WHERE r.user_id IS NULL OR NOT EXISTS (SELECT 1 FROM dim_users u WHERE u.user_id = r.user_id)
