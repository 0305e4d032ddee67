-- over: marketplace model
SELECT order_status, count(*) AS orders, count(DISTINCT orderID_BK) AS distinct_orders,
       count(*) / sum(count(*)) OVER () AS share
FROM fact_orders GROUP BY order_status
