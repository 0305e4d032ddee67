-- Key values held by several rows or with a NULL part; distinct_rows counts distinct whole rows.
WITH
ca AS (SELECT customer_id AS k, count(*) AS n FROM customer_accounts GROUP BY ALL),
cu AS (SELECT customer_id, extracted_at, count(*) AS n FROM customer_updates GROUP BY customer_id, customer_zip_code_prefix, customer_city, customer_state, extracted_at),
se AS (SELECT seller_id AS k, count(*) AS n FROM sellers GROUP BY seller_id, seller_zip_code_prefix, seller_city, seller_state),
pr AS (SELECT product_id AS k, count(*) AS n FROM products GROUP BY ALL),
cn AS (SELECT product_category_name AS k, count(*) AS n FROM category_names GROUP BY product_category_name, product_category_name_english),
oh AS (SELECT order_id AS k, count(*) AS n FROM order_headers GROUP BY order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, extracted_at),
oi AS (SELECT order_id, order_item_id, count(*) AS n FROM order_items GROUP BY order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value),
op AS (SELECT order_id, payment_sequential, count(*) AS n FROM order_payments GROUP BY order_id, payment_sequential, payment_type, payment_installments, payment_value),
orv AS (SELECT order_id, review_id, count(*) AS n FROM order_reviews GROUP BY review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp)
SELECT 'customer_accounts' AS table_name, coalesce(k, '') AS key_value, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows FROM ca GROUP BY k HAVING sum(n) > 1 OR k IS NULL
UNION ALL SELECT 'customer_updates', coalesce(customer_id, '') || '|' || coalesce(strftime(extracted_at, '%Y-%m-%d %H:%M:%S'), ''), CAST(sum(n) AS BIGINT), count(*) FROM cu GROUP BY customer_id, extracted_at HAVING sum(n) > 1 OR customer_id IS NULL OR extracted_at IS NULL
UNION ALL SELECT 'sellers', coalesce(k, ''), CAST(sum(n) AS BIGINT), count(*) FROM se GROUP BY k HAVING sum(n) > 1 OR k IS NULL
UNION ALL SELECT 'products', coalesce(k, ''), CAST(sum(n) AS BIGINT), count(*) FROM pr GROUP BY k HAVING sum(n) > 1 OR k IS NULL
UNION ALL SELECT 'category_names', coalesce(k, ''), CAST(sum(n) AS BIGINT), count(*) FROM cn GROUP BY k HAVING sum(n) > 1 OR k IS NULL
UNION ALL SELECT 'order_headers', coalesce(k, ''), CAST(sum(n) AS BIGINT), count(*) FROM oh GROUP BY k HAVING sum(n) > 1 OR k IS NULL
UNION ALL SELECT 'order_items', coalesce(order_id, '') || '|' || coalesce(CAST(order_item_id AS VARCHAR), ''), CAST(sum(n) AS BIGINT), count(*) FROM oi GROUP BY order_id, order_item_id HAVING sum(n) > 1 OR order_id IS NULL OR order_item_id IS NULL
UNION ALL SELECT 'order_payments', coalesce(order_id, '') || '|' || coalesce(CAST(payment_sequential AS VARCHAR), ''), CAST(sum(n) AS BIGINT), count(*) FROM op GROUP BY order_id, payment_sequential HAVING sum(n) > 1 OR order_id IS NULL OR payment_sequential IS NULL
UNION ALL SELECT 'order_reviews', coalesce(order_id, '') || '|' || coalesce(review_id, ''), CAST(sum(n) AS BIGINT), count(*) FROM orv GROUP BY order_id, review_id HAVING sum(n) > 1 OR order_id IS NULL OR review_id IS NULL
