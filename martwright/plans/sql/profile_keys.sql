-- Row count, distinct non-NULL values and NULLs of every raw column.
SELECT 'geo_points' AS table_name, 'geolocation_zip_code_prefix' AS column_name, count(*) AS row_count, count(DISTINCT geolocation_zip_code_prefix) AS distinct_values, count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS null_count, count(DISTINCT geolocation_zip_code_prefix) = count(*) AND count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) = 0 AS is_candidate_key FROM geo_points
UNION ALL SELECT 'geo_points' AS table_name, 'geolocation_lat' AS column_name, count(*) AS row_count, count(DISTINCT geolocation_lat) AS distinct_values, count(*) FILTER (WHERE geolocation_lat IS NULL) AS null_count, count(DISTINCT geolocation_lat) = count(*) AND count(*) FILTER (WHERE geolocation_lat IS NULL) = 0 AS is_candidate_key FROM geo_points
UNION ALL SELECT 'geo_points' AS table_name, 'geolocation_lng' AS column_name, count(*) AS row_count, count(DISTINCT geolocation_lng) AS distinct_values, count(*) FILTER (WHERE geolocation_lng IS NULL) AS null_count, count(DISTINCT geolocation_lng) = count(*) AND count(*) FILTER (WHERE geolocation_lng IS NULL) = 0 AS is_candidate_key FROM geo_points
UNION ALL SELECT 'geo_points' AS table_name, 'geolocation_city' AS column_name, count(*) AS row_count, count(DISTINCT geolocation_city) AS distinct_values, count(*) FILTER (WHERE geolocation_city IS NULL) AS null_count, count(DISTINCT geolocation_city) = count(*) AND count(*) FILTER (WHERE geolocation_city IS NULL) = 0 AS is_candidate_key FROM geo_points
UNION ALL SELECT 'geo_points' AS table_name, 'geolocation_state' AS column_name, count(*) AS row_count, count(DISTINCT geolocation_state) AS distinct_values, count(*) FILTER (WHERE geolocation_state IS NULL) AS null_count, count(DISTINCT geolocation_state) = count(*) AND count(*) FILTER (WHERE geolocation_state IS NULL) = 0 AS is_candidate_key FROM geo_points
UNION ALL SELECT 'customer_accounts' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_values, count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(DISTINCT customer_id) = count(*) AND count(*) FILTER (WHERE customer_id IS NULL) = 0 AS is_candidate_key FROM customer_accounts
UNION ALL SELECT 'customer_accounts' AS table_name, 'customer_unique_id' AS column_name, count(*) AS row_count, count(DISTINCT customer_unique_id) AS distinct_values, count(*) FILTER (WHERE customer_unique_id IS NULL) AS null_count, count(DISTINCT customer_unique_id) = count(*) AND count(*) FILTER (WHERE customer_unique_id IS NULL) = 0 AS is_candidate_key FROM customer_accounts
UNION ALL SELECT 'customer_accounts' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*) AS row_count, count(DISTINCT customer_zip_code_prefix) AS distinct_values, count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS null_count, count(DISTINCT customer_zip_code_prefix) = count(*) AND count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) = 0 AS is_candidate_key FROM customer_accounts
UNION ALL SELECT 'customer_accounts' AS table_name, 'customer_city' AS column_name, count(*) AS row_count, count(DISTINCT customer_city) AS distinct_values, count(*) FILTER (WHERE customer_city IS NULL) AS null_count, count(DISTINCT customer_city) = count(*) AND count(*) FILTER (WHERE customer_city IS NULL) = 0 AS is_candidate_key FROM customer_accounts
UNION ALL SELECT 'customer_accounts' AS table_name, 'customer_state' AS column_name, count(*) AS row_count, count(DISTINCT customer_state) AS distinct_values, count(*) FILTER (WHERE customer_state IS NULL) AS null_count, count(DISTINCT customer_state) = count(*) AND count(*) FILTER (WHERE customer_state IS NULL) = 0 AS is_candidate_key FROM customer_accounts
UNION ALL SELECT 'customer_updates' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_values, count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(DISTINCT customer_id) = count(*) AND count(*) FILTER (WHERE customer_id IS NULL) = 0 AS is_candidate_key FROM customer_updates
UNION ALL SELECT 'customer_updates' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*) AS row_count, count(DISTINCT customer_zip_code_prefix) AS distinct_values, count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS null_count, count(DISTINCT customer_zip_code_prefix) = count(*) AND count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) = 0 AS is_candidate_key FROM customer_updates
UNION ALL SELECT 'customer_updates' AS table_name, 'customer_city' AS column_name, count(*) AS row_count, count(DISTINCT customer_city) AS distinct_values, count(*) FILTER (WHERE customer_city IS NULL) AS null_count, count(DISTINCT customer_city) = count(*) AND count(*) FILTER (WHERE customer_city IS NULL) = 0 AS is_candidate_key FROM customer_updates
UNION ALL SELECT 'customer_updates' AS table_name, 'customer_state' AS column_name, count(*) AS row_count, count(DISTINCT customer_state) AS distinct_values, count(*) FILTER (WHERE customer_state IS NULL) AS null_count, count(DISTINCT customer_state) = count(*) AND count(*) FILTER (WHERE customer_state IS NULL) = 0 AS is_candidate_key FROM customer_updates
UNION ALL SELECT 'customer_updates' AS table_name, 'extracted_at' AS column_name, count(*) AS row_count, count(DISTINCT extracted_at) AS distinct_values, count(*) FILTER (WHERE extracted_at IS NULL) AS null_count, count(DISTINCT extracted_at) = count(*) AND count(*) FILTER (WHERE extracted_at IS NULL) = 0 AS is_candidate_key FROM customer_updates
UNION ALL SELECT 'sellers' AS table_name, 'seller_id' AS column_name, count(*) AS row_count, count(DISTINCT seller_id) AS distinct_values, count(*) FILTER (WHERE seller_id IS NULL) AS null_count, count(DISTINCT seller_id) = count(*) AND count(*) FILTER (WHERE seller_id IS NULL) = 0 AS is_candidate_key FROM sellers
UNION ALL SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, count(*) AS row_count, count(DISTINCT seller_zip_code_prefix) AS distinct_values, count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS null_count, count(DISTINCT seller_zip_code_prefix) = count(*) AND count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) = 0 AS is_candidate_key FROM sellers
UNION ALL SELECT 'sellers' AS table_name, 'seller_city' AS column_name, count(*) AS row_count, count(DISTINCT seller_city) AS distinct_values, count(*) FILTER (WHERE seller_city IS NULL) AS null_count, count(DISTINCT seller_city) = count(*) AND count(*) FILTER (WHERE seller_city IS NULL) = 0 AS is_candidate_key FROM sellers
UNION ALL SELECT 'sellers' AS table_name, 'seller_state' AS column_name, count(*) AS row_count, count(DISTINCT seller_state) AS distinct_values, count(*) FILTER (WHERE seller_state IS NULL) AS null_count, count(DISTINCT seller_state) = count(*) AND count(*) FILTER (WHERE seller_state IS NULL) = 0 AS is_candidate_key FROM sellers
UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(DISTINCT product_id) AS distinct_values, count(*) FILTER (WHERE product_id IS NULL) AS null_count, count(DISTINCT product_id) = count(*) AND count(*) FILTER (WHERE product_id IS NULL) = 0 AS is_candidate_key FROM products
UNION ALL SELECT 'products' AS table_name, 'product_category_name' AS column_name, count(*) AS row_count, count(DISTINCT product_category_name) AS distinct_values, count(*) FILTER (WHERE product_category_name IS NULL) AS null_count, count(DISTINCT product_category_name) = count(*) AND count(*) FILTER (WHERE product_category_name IS NULL) = 0 AS is_candidate_key FROM products
UNION ALL SELECT 'products' AS table_name, 'product_name_length' AS column_name, count(*) AS row_count, count(DISTINCT product_name_length) AS distinct_values, count(*) FILTER (WHERE product_name_length IS NULL) AS null_count, count(DISTINCT product_name_length) = count(*) AND count(*) FILTER (WHERE product_name_length IS NULL) = 0 AS is_candidate_key FROM products
UNION ALL SELECT 'products' AS table_name, 'product_description_length' AS column_name, count(*) AS row_count, count(DISTINCT product_description_length) AS distinct_values, count(*) FILTER (WHERE product_description_length IS NULL) AS null_count, count(DISTINCT product_description_length) = count(*) AND count(*) FILTER (WHERE product_description_length IS NULL) = 0 AS is_candidate_key FROM products
UNION ALL SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, count(*) AS row_count, count(DISTINCT product_photos_qty) AS distinct_values, count(*) FILTER (WHERE product_photos_qty IS NULL) AS null_count, count(DISTINCT product_photos_qty) = count(*) AND count(*) FILTER (WHERE product_photos_qty IS NULL) = 0 AS is_candidate_key FROM products
UNION ALL SELECT 'products' AS table_name, 'product_weight_g' AS column_name, count(*) AS row_count, count(DISTINCT product_weight_g) AS distinct_values, count(*) FILTER (WHERE product_weight_g IS NULL) AS null_count, count(DISTINCT product_weight_g) = count(*) AND count(*) FILTER (WHERE product_weight_g IS NULL) = 0 AS is_candidate_key FROM products
UNION ALL SELECT 'products' AS table_name, 'product_length_cm' AS column_name, count(*) AS row_count, count(DISTINCT product_length_cm) AS distinct_values, count(*) FILTER (WHERE product_length_cm IS NULL) AS null_count, count(DISTINCT product_length_cm) = count(*) AND count(*) FILTER (WHERE product_length_cm IS NULL) = 0 AS is_candidate_key FROM products
UNION ALL SELECT 'products' AS table_name, 'product_height_cm' AS column_name, count(*) AS row_count, count(DISTINCT product_height_cm) AS distinct_values, count(*) FILTER (WHERE product_height_cm IS NULL) AS null_count, count(DISTINCT product_height_cm) = count(*) AND count(*) FILTER (WHERE product_height_cm IS NULL) = 0 AS is_candidate_key FROM products
UNION ALL SELECT 'products' AS table_name, 'product_width_cm' AS column_name, count(*) AS row_count, count(DISTINCT product_width_cm) AS distinct_values, count(*) FILTER (WHERE product_width_cm IS NULL) AS null_count, count(DISTINCT product_width_cm) = count(*) AND count(*) FILTER (WHERE product_width_cm IS NULL) = 0 AS is_candidate_key FROM products
UNION ALL SELECT 'category_names' AS table_name, 'product_category_name' AS column_name, count(*) AS row_count, count(DISTINCT product_category_name) AS distinct_values, count(*) FILTER (WHERE product_category_name IS NULL) AS null_count, count(DISTINCT product_category_name) = count(*) AND count(*) FILTER (WHERE product_category_name IS NULL) = 0 AS is_candidate_key FROM category_names
UNION ALL SELECT 'category_names' AS table_name, 'product_category_name_english' AS column_name, count(*) AS row_count, count(DISTINCT product_category_name_english) AS distinct_values, count(*) FILTER (WHERE product_category_name_english IS NULL) AS null_count, count(DISTINCT product_category_name_english) = count(*) AND count(*) FILTER (WHERE product_category_name_english IS NULL) = 0 AS is_candidate_key FROM category_names
UNION ALL SELECT 'order_headers' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(DISTINCT order_id) AS distinct_values, count(*) FILTER (WHERE order_id IS NULL) AS null_count, count(DISTINCT order_id) = count(*) AND count(*) FILTER (WHERE order_id IS NULL) = 0 AS is_candidate_key FROM order_headers
UNION ALL SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_values, count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(DISTINCT customer_id) = count(*) AND count(*) FILTER (WHERE customer_id IS NULL) = 0 AS is_candidate_key FROM order_headers
UNION ALL SELECT 'order_headers' AS table_name, 'order_status' AS column_name, count(*) AS row_count, count(DISTINCT order_status) AS distinct_values, count(*) FILTER (WHERE order_status IS NULL) AS null_count, count(DISTINCT order_status) = count(*) AND count(*) FILTER (WHERE order_status IS NULL) = 0 AS is_candidate_key FROM order_headers
UNION ALL SELECT 'order_headers' AS table_name, 'order_purchase_timestamp' AS column_name, count(*) AS row_count, count(DISTINCT order_purchase_timestamp) AS distinct_values, count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS null_count, count(DISTINCT order_purchase_timestamp) = count(*) AND count(*) FILTER (WHERE order_purchase_timestamp IS NULL) = 0 AS is_candidate_key FROM order_headers
UNION ALL SELECT 'order_headers' AS table_name, 'order_approved_at' AS column_name, count(*) AS row_count, count(DISTINCT order_approved_at) AS distinct_values, count(*) FILTER (WHERE order_approved_at IS NULL) AS null_count, count(DISTINCT order_approved_at) = count(*) AND count(*) FILTER (WHERE order_approved_at IS NULL) = 0 AS is_candidate_key FROM order_headers
UNION ALL SELECT 'order_headers' AS table_name, 'order_delivered_carrier_date' AS column_name, count(*) AS row_count, count(DISTINCT order_delivered_carrier_date) AS distinct_values, count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS null_count, count(DISTINCT order_delivered_carrier_date) = count(*) AND count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) = 0 AS is_candidate_key FROM order_headers
UNION ALL SELECT 'order_headers' AS table_name, 'order_delivered_customer_date' AS column_name, count(*) AS row_count, count(DISTINCT order_delivered_customer_date) AS distinct_values, count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS null_count, count(DISTINCT order_delivered_customer_date) = count(*) AND count(*) FILTER (WHERE order_delivered_customer_date IS NULL) = 0 AS is_candidate_key FROM order_headers
UNION ALL SELECT 'order_headers' AS table_name, 'order_estimated_delivery_date' AS column_name, count(*) AS row_count, count(DISTINCT order_estimated_delivery_date) AS distinct_values, count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS null_count, count(DISTINCT order_estimated_delivery_date) = count(*) AND count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) = 0 AS is_candidate_key FROM order_headers
UNION ALL SELECT 'order_headers' AS table_name, 'extracted_at' AS column_name, count(*) AS row_count, count(DISTINCT extracted_at) AS distinct_values, count(*) FILTER (WHERE extracted_at IS NULL) AS null_count, count(DISTINCT extracted_at) = count(*) AND count(*) FILTER (WHERE extracted_at IS NULL) = 0 AS is_candidate_key FROM order_headers
UNION ALL SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(DISTINCT order_id) AS distinct_values, count(*) FILTER (WHERE order_id IS NULL) AS null_count, count(DISTINCT order_id) = count(*) AND count(*) FILTER (WHERE order_id IS NULL) = 0 AS is_candidate_key FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(*) AS row_count, count(DISTINCT order_item_id) AS distinct_values, count(*) FILTER (WHERE order_item_id IS NULL) AS null_count, count(DISTINCT order_item_id) = count(*) AND count(*) FILTER (WHERE order_item_id IS NULL) = 0 AS is_candidate_key FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(DISTINCT product_id) AS distinct_values, count(*) FILTER (WHERE product_id IS NULL) AS null_count, count(DISTINCT product_id) = count(*) AND count(*) FILTER (WHERE product_id IS NULL) = 0 AS is_candidate_key FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'seller_id' AS column_name, count(*) AS row_count, count(DISTINCT seller_id) AS distinct_values, count(*) FILTER (WHERE seller_id IS NULL) AS null_count, count(DISTINCT seller_id) = count(*) AND count(*) FILTER (WHERE seller_id IS NULL) = 0 AS is_candidate_key FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, count(*) AS row_count, count(DISTINCT shipping_limit_date) AS distinct_values, count(*) FILTER (WHERE shipping_limit_date IS NULL) AS null_count, count(DISTINCT shipping_limit_date) = count(*) AND count(*) FILTER (WHERE shipping_limit_date IS NULL) = 0 AS is_candidate_key FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'price' AS column_name, count(*) AS row_count, count(DISTINCT price) AS distinct_values, count(*) FILTER (WHERE price IS NULL) AS null_count, count(DISTINCT price) = count(*) AND count(*) FILTER (WHERE price IS NULL) = 0 AS is_candidate_key FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'freight_value' AS column_name, count(*) AS row_count, count(DISTINCT freight_value) AS distinct_values, count(*) FILTER (WHERE freight_value IS NULL) AS null_count, count(DISTINCT freight_value) = count(*) AND count(*) FILTER (WHERE freight_value IS NULL) = 0 AS is_candidate_key FROM order_items
UNION ALL SELECT 'order_payments' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(DISTINCT order_id) AS distinct_values, count(*) FILTER (WHERE order_id IS NULL) AS null_count, count(DISTINCT order_id) = count(*) AND count(*) FILTER (WHERE order_id IS NULL) = 0 AS is_candidate_key FROM order_payments
UNION ALL SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, count(*) AS row_count, count(DISTINCT payment_sequential) AS distinct_values, count(*) FILTER (WHERE payment_sequential IS NULL) AS null_count, count(DISTINCT payment_sequential) = count(*) AND count(*) FILTER (WHERE payment_sequential IS NULL) = 0 AS is_candidate_key FROM order_payments
UNION ALL SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, count(*) AS row_count, count(DISTINCT payment_type) AS distinct_values, count(*) FILTER (WHERE payment_type IS NULL) AS null_count, count(DISTINCT payment_type) = count(*) AND count(*) FILTER (WHERE payment_type IS NULL) = 0 AS is_candidate_key FROM order_payments
UNION ALL SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, count(*) AS row_count, count(DISTINCT payment_installments) AS distinct_values, count(*) FILTER (WHERE payment_installments IS NULL) AS null_count, count(DISTINCT payment_installments) = count(*) AND count(*) FILTER (WHERE payment_installments IS NULL) = 0 AS is_candidate_key FROM order_payments
UNION ALL SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, count(*) AS row_count, count(DISTINCT payment_value) AS distinct_values, count(*) FILTER (WHERE payment_value IS NULL) AS null_count, count(DISTINCT payment_value) = count(*) AND count(*) FILTER (WHERE payment_value IS NULL) = 0 AS is_candidate_key FROM order_payments
UNION ALL SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, count(*) AS row_count, count(DISTINCT review_id) AS distinct_values, count(*) FILTER (WHERE review_id IS NULL) AS null_count, count(DISTINCT review_id) = count(*) AND count(*) FILTER (WHERE review_id IS NULL) = 0 AS is_candidate_key FROM order_reviews
UNION ALL SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(DISTINCT order_id) AS distinct_values, count(*) FILTER (WHERE order_id IS NULL) AS null_count, count(DISTINCT order_id) = count(*) AND count(*) FILTER (WHERE order_id IS NULL) = 0 AS is_candidate_key FROM order_reviews
UNION ALL SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, count(*) AS row_count, count(DISTINCT review_score) AS distinct_values, count(*) FILTER (WHERE review_score IS NULL) AS null_count, count(DISTINCT review_score) = count(*) AND count(*) FILTER (WHERE review_score IS NULL) = 0 AS is_candidate_key FROM order_reviews
UNION ALL SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, count(*) AS row_count, count(DISTINCT review_comment_title) AS distinct_values, count(*) FILTER (WHERE review_comment_title IS NULL) AS null_count, count(DISTINCT review_comment_title) = count(*) AND count(*) FILTER (WHERE review_comment_title IS NULL) = 0 AS is_candidate_key FROM order_reviews
UNION ALL SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, count(*) AS row_count, count(DISTINCT review_comment_message) AS distinct_values, count(*) FILTER (WHERE review_comment_message IS NULL) AS null_count, count(DISTINCT review_comment_message) = count(*) AND count(*) FILTER (WHERE review_comment_message IS NULL) = 0 AS is_candidate_key FROM order_reviews
UNION ALL SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, count(*) AS row_count, count(DISTINCT review_creation_date) AS distinct_values, count(*) FILTER (WHERE review_creation_date IS NULL) AS null_count, count(DISTINCT review_creation_date) = count(*) AND count(*) FILTER (WHERE review_creation_date IS NULL) = 0 AS is_candidate_key FROM order_reviews
UNION ALL SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, count(*) AS row_count, count(DISTINCT review_answer_timestamp) AS distinct_values, count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS null_count, count(DISTINCT review_answer_timestamp) = count(*) AND count(*) FILTER (WHERE review_answer_timestamp IS NULL) = 0 AS is_candidate_key FROM order_reviews
