, cohorts AS (
  SELECT user_id, CAST(date_trunc('month', created_date) AS DATE) AS cohort_month
  FROM dim_users WHERE created_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
activity AS (
  SELECT c.cohort_month,
         CAST((year(r.date_scanned) - year(c.cohort_month)) * 12
              + month(r.date_scanned) - month(c.cohort_month) AS INTEGER) AS months_since_signup,
         r.user_id
  FROM cohorts c JOIN fct_receipts r ON r.user_id = c.user_id
  WHERE r.date_scanned IS NOT NULL)
SELECT a.cohort_month, a.months_since_signup, s.cohort_size,
       count(DISTINCT a.user_id) AS active_users, count(*) AS receipts
FROM activity a JOIN sizes s ON a.cohort_month = s.cohort_month
GROUP BY 1, 2, 3
