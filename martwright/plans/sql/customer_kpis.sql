-- over: marketplace model
SELECT count(*) AS total_orders, count(DISTINCT f.orderID_BK) AS distinct_orders,
       count(DISTINCT h.customerID_BK) AS total_customers,
       count(*) / nullif(count(DISTINCT h.customerID_BK), 0) AS orders_per_customer
FROM fact_orders f LEFT JOIN customer_history h ON h.customerID_SK = f.customerID_FK
