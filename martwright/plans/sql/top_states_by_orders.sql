-- over: marketplace model
SELECT CAST(row_number() OVER (ORDER BY orders DESC, customer_state) AS INTEGER) AS rank, customer_state, orders, distinct_orders
FROM (SELECT h.customer_state, count(*) AS orders, count(DISTINCT f.orderID_BK) AS distinct_orders
      FROM fact_orders f JOIN customer_history h ON h.customerID_SK = f.customerID_FK GROUP BY 1)
ORDER BY orders DESC, customer_state LIMIT 10
