-- over: marketplace model
SELECT CAST(row_number() OVER (ORDER BY l.orderID_BK, l.order_item_BK, p.payment_sequential) AS BIGINT) AS order_item_SK,
       l.orderID_BK, l.order_item_BK, p.payment_sequential, l.customerID_FK, l.sellerID_FK, l.productID_FK,
       CAST(p.paymentID_SK AS BIGINT) AS paymentID_FK,
       l.purchase_date_FK, l.purchase_time_FK, l.approved_date_FK, l.approved_time_FK, l.carrier_date_FK, l.carrier_time_FK,
       l.delivered_date_FK, l.delivered_time_FK, l.estimated_date_FK, l.estimated_time_FK,
       l.price, l.freight_value, l.order_status
FROM fact_lines l JOIN dim_order_payments p ON p.orderID_BK = l.orderID_BK
WHERE l.reason IS NULL
