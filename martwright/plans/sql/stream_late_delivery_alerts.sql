-- Each order's first extract showing delivery after the estimated date.
SELECT order_id, CAST(arg_min(CAST(order_delivered_customer_date AS DATE) - CAST(order_estimated_delivery_date AS DATE), extracted_at) AS INTEGER) AS days_late,
       min(extracted_at) AS first_seen
FROM order_headers
WHERE order_delivered_customer_date IS NOT NULL
  AND CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)
GROUP BY order_id
