-- Rows, distinct rows and exact repeats of every raw extract.
SELECT 'geo_points' AS table_name, (SELECT count(*) FROM geo_points) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM geo_points)) AS distinct_rows, (SELECT count(*) FROM geo_points) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geo_points)) AS repeated_rows
UNION ALL SELECT 'customer_accounts' AS table_name, (SELECT count(*) FROM customer_accounts) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_accounts)) AS distinct_rows, (SELECT count(*) FROM customer_accounts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_accounts)) AS repeated_rows
UNION ALL SELECT 'customer_updates' AS table_name, (SELECT count(*) FROM customer_updates) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_updates)) AS distinct_rows, (SELECT count(*) FROM customer_updates) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_updates)) AS repeated_rows
UNION ALL SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS distinct_rows, (SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS repeated_rows
UNION ALL SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS distinct_rows, (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS repeated_rows
UNION ALL SELECT 'category_names' AS table_name, (SELECT count(*) FROM category_names) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM category_names)) AS distinct_rows, (SELECT count(*) FROM category_names) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_names)) AS repeated_rows
UNION ALL SELECT 'order_headers' AS table_name, (SELECT count(*) FROM order_headers) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS distinct_rows, (SELECT count(*) FROM order_headers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS repeated_rows
UNION ALL SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS distinct_rows, (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_rows
UNION ALL SELECT 'order_payments' AS table_name, (SELECT count(*) FROM order_payments) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS distinct_rows, (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS repeated_rows
UNION ALL SELECT 'order_reviews' AS table_name, (SELECT count(*) FROM order_reviews) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS distinct_rows, (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS repeated_rows
