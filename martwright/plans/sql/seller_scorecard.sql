-- over: marketplace model
WITH rows AS (
    SELECT s.sellerID_BK, f.orderID_BK, f.price, f.delivered_date_FK <> -1 AS known, d.d - p.d AS days, d.d AS dd, e.d AS ed
    FROM fact_orders f JOIN dim_seller s ON s.sellerID_SK = f.sellerID_FK
    JOIN key_dates p ON p.date_sk = f.purchase_date_FK
    LEFT JOIN key_dates d ON d.date_sk = f.delivered_date_FK
    LEFT JOIN key_dates e ON e.date_sk = f.estimated_date_FK
),
sales AS (
    SELECT sellerID_BK, CAST(round(sum(CAST(price AS DECIMAL(20, 6))), 2) AS DOUBLE) AS revenue, count(*) AS item_rows,
           count(DISTINCT orderID_BK) AS distinct_orders, avg(days) FILTER (WHERE known) AS avg_delivery_days,
           count(*) FILTER (WHERE known AND dd > ed) AS late_deliveries
    FROM rows GROUP BY sellerID_BK
),
reviews AS (
    SELECT pairs.sellerID_BK, count(r.review_score) AS review_count, avg(r.review_score) AS avg_review_score
    FROM (SELECT DISTINCT sellerID_BK, orderID_BK FROM rows) pairs
    JOIN fact_reviews r ON r.orderID_BK = pairs.orderID_BK
    GROUP BY pairs.sellerID_BK
)
SELECT s.*, coalesce(r.review_count, 0) AS review_count, r.avg_review_score
FROM sales s LEFT JOIN reviews r USING (sellerID_BK)
