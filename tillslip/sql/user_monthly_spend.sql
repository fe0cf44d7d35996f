SELECT user_id, CAST(date_trunc('month', date_scanned) AS DATE) AS scan_month,
       count(*) AS receipts,
       count(*) FILTER (WHERE rewards_receipt_status = 'ACCEPTED') AS accepted_receipts,
       CAST(sum(total_spent) AS DECIMAL(38,2)) AS total_spent
FROM fct_receipts
WHERE user_id IS NOT NULL AND date_scanned IS NOT NULL
GROUP BY 1, 2
