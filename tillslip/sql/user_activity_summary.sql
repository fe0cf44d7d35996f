, per_user AS (
  SELECT user_id, count(*) AS n, min(date_scanned) AS first_scan, max(date_scanned) AS last_scan,
         CAST(sum(total_spent) AS DECIMAL(38,2)) AS total_spent,
         count(*) FILTER (WHERE rewards_receipt_status = 'ACCEPTED') AS accepted
  FROM fct_receipts WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.user_id, coalesce(p.n, 0) AS receipts, p.first_scan, p.last_scan, p.total_spent,
       CASE WHEN coalesce(p.n, 0) > 0 THEN p.accepted / p.n END AS accepted_share
FROM dim_users u LEFT JOIN per_user p ON u.user_id = p.user_id
