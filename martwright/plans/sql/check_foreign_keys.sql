-- Child values with no equal parent value, per relation; NULL child values pass.
SELECT 'orders_customers' AS relation, customer_id AS child_value, count(*) AS child_rows FROM order_headers
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_accounts WHERE customer_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'items_orders', order_id, count(*) FROM order_items
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'payments_orders', order_id, count(*) FROM order_payments
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'reviews_orders', order_id, count(*) FROM order_reviews
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'items_products', product_id, count(*) FROM order_items
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'items_sellers', seller_id, count(*) FROM order_items
  WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'customers_geo', CAST(customer_zip_code_prefix AS VARCHAR), count(*) FROM customer_accounts
  WHERE customer_zip_code_prefix IS NOT NULL AND customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geo_points WHERE geolocation_zip_code_prefix IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'sellers_geo', CAST(seller_zip_code_prefix AS VARCHAR), count(*) FROM sellers
  WHERE seller_zip_code_prefix IS NOT NULL AND seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geo_points WHERE geolocation_zip_code_prefix IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'products_categories', product_category_name, count(*) FROM products
  WHERE product_category_name IS NOT NULL AND product_category_name NOT IN (SELECT product_category_name FROM category_names WHERE product_category_name IS NOT NULL) GROUP BY 2
