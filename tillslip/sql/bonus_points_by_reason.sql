SELECT bonus_points_earned_reason, count(*) AS receipts,
       count(bonus_points_earned) AS with_points,
       CAST(sum(bonus_points_earned) AS BIGINT) AS bonus_points
FROM fct_receipts
GROUP BY 1
