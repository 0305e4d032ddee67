-- Rows breaking each warehouse column rule of the raw order extracts (NULL breaks only not_null).
SELECT 'order_headers' AS table_name, 'order_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM order_headers
UNION ALL SELECT 'order_headers', 'customer_id', 'not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'order_status', 'not_null', count(*) FILTER (WHERE order_status IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'order_purchase_timestamp', 'not_null', count(*) FILTER (WHERE order_purchase_timestamp IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'order_estimated_delivery_date', 'not_null', count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) FROM order_headers
UNION ALL SELECT 'order_items', 'order_id', 'not_null', count(*) FILTER (WHERE order_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'order_item_id', 'not_null', count(*) FILTER (WHERE order_item_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'product_id', 'not_null', count(*) FILTER (WHERE product_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'seller_id', 'not_null', count(*) FILTER (WHERE seller_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'order_item_id', 'range_0_255', count(*) FILTER (WHERE order_item_id NOT BETWEEN 0 AND 255) FROM order_items
UNION ALL SELECT 'order_items', 'price', 'non_negative', count(*) FILTER (WHERE price < 0) FROM order_items
UNION ALL SELECT 'order_items', 'freight_value', 'non_negative', count(*) FILTER (WHERE freight_value < 0) FROM order_items
UNION ALL SELECT 'order_payments', 'order_id', 'not_null', count(*) FILTER (WHERE order_id IS NULL) FROM order_payments
UNION ALL SELECT 'order_payments', 'payment_sequential', 'not_null', count(*) FILTER (WHERE payment_sequential IS NULL) FROM order_payments
UNION ALL SELECT 'order_payments', 'payment_sequential', 'range_0_255', count(*) FILTER (WHERE payment_sequential NOT BETWEEN 0 AND 255) FROM order_payments
UNION ALL SELECT 'order_payments', 'payment_installments', 'range_0_255', count(*) FILTER (WHERE payment_installments NOT BETWEEN 0 AND 255) FROM order_payments
UNION ALL SELECT 'order_payments', 'payment_value', 'non_negative', count(*) FILTER (WHERE payment_value < 0) FROM order_payments
UNION ALL SELECT 'order_payments', 'payment_installments', 'positive', count(*) FILTER (WHERE payment_installments <= 0) FROM order_payments
UNION ALL SELECT 'order_reviews', 'review_id', 'not_null', count(*) FILTER (WHERE review_id IS NULL) FROM order_reviews
UNION ALL SELECT 'order_reviews', 'order_id', 'not_null', count(*) FILTER (WHERE order_id IS NULL) FROM order_reviews
UNION ALL SELECT 'order_reviews', 'review_score', 'range_0_255', count(*) FILTER (WHERE review_score NOT BETWEEN 0 AND 255) FROM order_reviews
UNION ALL SELECT 'order_reviews', 'review_score', 'score_1_5', count(*) FILTER (WHERE review_score NOT BETWEEN 1 AND 5) FROM order_reviews
