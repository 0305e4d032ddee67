-- over: marketplace model
SELECT order_id, order_status,
       epoch_us(order_approved_at - order_purchase_timestamp) / 3600e6 AS approval_hours,
       epoch_us(order_delivered_carrier_date - order_approved_at) / 86400e6 AS carrier_days,
       epoch_us(order_delivered_customer_date - order_purchase_timestamp) / 86400e6 AS delivery_days,
       epoch_us(order_estimated_delivery_date - order_delivered_customer_date) / 86400e6 AS estimate_gap_days
FROM current_orders
