-- over: marketplace model
SELECT o.total_orders, o.distinct_orders, o.revenue, o.total_customers, r.avg_review_score
FROM (SELECT count(*) AS total_orders, count(DISTINCT f.orderID_BK) AS distinct_orders,
             CAST(round(sum(CAST(f.price AS DECIMAL(20, 6))), 2) AS DOUBLE) AS revenue,
             count(DISTINCT h.customerID_BK) AS total_customers
      FROM fact_orders f LEFT JOIN customer_history h ON h.customerID_SK = f.customerID_FK) o,
     (SELECT avg(review_score) AS avg_review_score FROM fact_reviews) r
