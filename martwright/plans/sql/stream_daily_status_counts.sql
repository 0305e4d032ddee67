-- over: marketplace model
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, order_status, count(*) AS orders
FROM current_orders GROUP BY 1, 2
