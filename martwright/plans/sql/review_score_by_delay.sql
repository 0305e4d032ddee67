-- over: marketplace model
WITH orders AS (
    SELECT orderID_BK, any_value(delivered_date_FK) AS dk, any_value(estimated_date_FK) AS ek FROM fact_orders GROUP BY orderID_BK
),
bucketed AS (
    SELECT o.orderID_BK,
           CASE WHEN o.dk = -1 THEN 'unknown'
                WHEN d.d - e.d <= 0 THEN 'on_time' WHEN d.d - e.d <= 3 THEN '1_3' WHEN d.d - e.d <= 7 THEN '4_7'
                WHEN d.d - e.d <= 14 THEN '8_14' ELSE 'over_14' END AS bucket
    FROM orders o LEFT JOIN key_dates d ON d.date_sk = o.dk LEFT JOIN key_dates e ON e.date_sk = o.ek
)
SELECT b.bucket, count(DISTINCT b.orderID_BK) AS orders, count(r.review_score) AS reviews, avg(r.review_score) AS avg_review_score
FROM bucketed b LEFT JOIN fact_reviews r ON r.orderID_BK = b.orderID_BK
GROUP BY b.bucket
