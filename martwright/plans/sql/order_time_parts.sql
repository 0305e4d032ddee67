-- over: marketplace model
SELECT order_id, 'purchase' AS role, CAST(order_purchase_timestamp AS DATE) AS role_date, strftime(order_purchase_timestamp, '%H:%M:%S') AS role_time, purchase_date_FK AS date_key, purchase_time_FK AS time_key FROM role_keys
UNION ALL
SELECT order_id, 'approved' AS role, CAST(order_approved_at AS DATE) AS role_date, strftime(order_approved_at, '%H:%M:%S') AS role_time, approved_date_FK AS date_key, approved_time_FK AS time_key FROM role_keys
UNION ALL
SELECT order_id, 'carrier' AS role, CAST(order_delivered_carrier_date AS DATE) AS role_date, strftime(order_delivered_carrier_date, '%H:%M:%S') AS role_time, carrier_date_FK AS date_key, carrier_time_FK AS time_key FROM role_keys
UNION ALL
SELECT order_id, 'delivered' AS role, CAST(order_delivered_customer_date AS DATE) AS role_date, strftime(order_delivered_customer_date, '%H:%M:%S') AS role_time, delivered_date_FK AS date_key, delivered_time_FK AS time_key FROM role_keys
UNION ALL
SELECT order_id, 'estimated' AS role, CAST(order_estimated_delivery_date AS DATE) AS role_date, strftime(order_estimated_delivery_date, '%H:%M:%S') AS role_time, estimated_date_FK AS date_key, estimated_time_FK AS time_key FROM role_keys
