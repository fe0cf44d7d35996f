SELECT * FROM fct_receipts
