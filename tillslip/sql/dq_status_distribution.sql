, counts AS (
  SELECT rewards_receipt_status, count(*) AS count FROM fct_receipts GROUP BY 1),
shares AS (
  -- percentage times 10^5, rounded half up with integer arithmetic
  SELECT rewards_receipt_status, count,
         (CAST(count AS HUGEINT) * 20000000 + sum(count) OVER ())
           // (2 * sum(count) OVER ()) AS scaled
  FROM counts)
SELECT rewards_receipt_status, count,
       CAST(scaled // 100000 AS VARCHAR) || '.' || lpad(CAST(scaled % 100000 AS VARCHAR), 5, '0')
         || '%' AS percentage
FROM shares
