SELECT 'Invalid Date Records' AS test, count(*) AS count
FROM fct_receipts
WHERE create_date > date_scanned OR date_scanned > finished_date OR purchase_date > date_scanned
