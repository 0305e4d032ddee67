-- over: marketplace model
SELECT * FROM (
    WITH kept_orders AS (
        SELECT order_id FROM current_orders WHERE customer_id IN (SELECT customer_id FROM customer_accounts)
    ),
    items AS (
        SELECT i.*, (i.order_id IN (SELECT order_id FROM kept_orders)
                     AND i.product_id IN (SELECT product_id FROM products)
                     AND i.seller_id IN (SELECT seller_id FROM sellers)) AS kept
        FROM items_distinct i
    )
    SELECT 'customers' AS table_name, (SELECT count(*) FROM customer_accounts) AS rows_kept, 0 AS rows_quarantined
    UNION ALL SELECT 'geolocation', (SELECT count(*) FROM zip_prefixes), 0
    UNION ALL SELECT 'orders', (SELECT count(*) FROM kept_orders), (SELECT count(*) FROM current_orders) - (SELECT count(*) FROM kept_orders)
    UNION ALL SELECT 'order_items', (SELECT count(*) FILTER (WHERE kept) FROM items), (SELECT count(*) FILTER (WHERE NOT kept) FROM items)
    UNION ALL SELECT 'order_payments',
        (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments) WHERE order_id IN (SELECT order_id FROM kept_orders)),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments) WHERE order_id NOT IN (SELECT order_id FROM kept_orders))
    UNION ALL SELECT 'order_reviews',
        (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews) WHERE order_id IN (SELECT order_id FROM kept_orders)),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews) WHERE order_id NOT IN (SELECT order_id FROM kept_orders))
    UNION ALL SELECT 'products', (SELECT count(*) FROM products), 0
    UNION ALL SELECT 'sellers', (SELECT count(*) FROM sellers), 0
    UNION ALL SELECT 'category_translation', (SELECT count(*) FROM category_translation), 0
)
