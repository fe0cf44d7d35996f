, counts AS (
  SELECT user_id, count(*) AS receipts FROM fct_receipts
  WHERE user_id IS NOT NULL GROUP BY user_id
  ORDER BY receipts DESC, user_id LIMIT 10)
SELECT c.user_id, c.receipts,
       c.receipts / (SELECT count(*) FROM fct_receipts) AS share,
       EXISTS (SELECT 1 FROM dim_users u WHERE u.user_id = c.user_id) AS in_dim_users
FROM counts c
