SELECT CAST(date_trunc('month', date_scanned) AS DATE) AS scan_month,
       rewards_receipt_status, count(*) AS receipts,
       CAST(sum(total_spent) AS DECIMAL(38,2)) AS total_spent
FROM fct_receipts
GROUP BY 1, 2
