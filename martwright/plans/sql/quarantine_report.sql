-- over: marketplace model
SELECT table_name, reason, row_key FROM (
    WITH kept_orders AS (
        SELECT order_id FROM current_orders WHERE customer_id IN (SELECT customer_id FROM customer_accounts)
    )
    SELECT 'orders' AS table_name, 'customer' AS reason, order_id AS row_key FROM current_orders
    WHERE customer_id NOT IN (SELECT customer_id FROM customer_accounts)
    UNION ALL
    SELECT 'order_items',
           CASE WHEN order_id NOT IN (SELECT order_id FROM kept_orders) THEN 'order'
                WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'product' ELSE 'seller' END,
           order_id || '|' || CAST(order_item_id AS VARCHAR)
    FROM items_distinct
    WHERE order_id NOT IN (SELECT order_id FROM kept_orders) OR product_id NOT IN (SELECT product_id FROM products)
       OR seller_id NOT IN (SELECT seller_id FROM sellers)
    UNION ALL
    SELECT 'order_payments', 'order', order_id || '|' || CAST(payment_sequential AS VARCHAR)
    FROM (SELECT DISTINCT * FROM order_payments) WHERE order_id NOT IN (SELECT order_id FROM kept_orders)
    UNION ALL
    SELECT 'order_reviews', 'order', order_id || '|' || review_id
    FROM (SELECT DISTINCT * FROM order_reviews) WHERE order_id NOT IN (SELECT order_id FROM kept_orders)
)
