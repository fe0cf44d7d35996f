SELECT u.state, CAST(date_trunc('month', r.date_scanned) AS DATE) AS scan_month,
       count(DISTINCT r.user_id) AS users, count(*) AS receipts,
       CAST(sum(r.total_spent) AS DECIMAL(38,2)) AS total_spent
FROM fct_receipts r JOIN dim_users u ON r.user_id = u.user_id
WHERE r.date_scanned IS NOT NULL
GROUP BY 1, 2
