-- over: marketplace model
SELECT * FROM (
    WITH orders_page AS (
        SELECT count(*) AS total_orders, count(DISTINCT f.orderID_BK) AS distinct_orders,
               CAST(round(sum(CAST(f.price AS DECIMAL(20, 6))), 2) AS DOUBLE) AS revenue,
               count(DISTINCT h.customerID_BK) AS total_customers, count(DISTINCT f.sellerID_FK) AS total_sellers
        FROM fact_orders f LEFT JOIN customer_history h ON h.customerID_SK = f.customerID_FK
    ),
    reviews_page AS (SELECT avg(review_score) AS avg_review_score, count(*) AS review_count FROM fact_reviews),
    delivery_page AS (
        SELECT avg(d.d - p.d) FILTER (WHERE f.delivered_date_FK <> -1) AS avg_delivery_days,
               count(*) FILTER (WHERE f.delivered_date_FK <> -1 AND d.d > e.d) AS late_deliveries,
               count(*) FILTER (WHERE f.delivered_date_FK <> -1) AS known_rows, count(*) AS total_orders
        FROM fact_orders f JOIN key_dates p ON p.date_sk = f.purchase_date_FK
        LEFT JOIN key_dates d ON d.date_sk = f.delivered_date_FK LEFT JOIN key_dates e ON e.date_sk = f.estimated_date_FK
    )
    SELECT 'sales' AS page, 'total_orders' AS metric, CAST(total_orders AS DOUBLE) AS value FROM orders_page
    UNION ALL SELECT 'sales', 'distinct_orders', distinct_orders FROM orders_page
    UNION ALL SELECT 'sales', 'revenue', revenue FROM orders_page
    UNION ALL SELECT 'sales', 'total_customers', total_customers FROM orders_page
    UNION ALL SELECT 'sales', 'avg_review_score', avg_review_score FROM reviews_page
    UNION ALL SELECT 'customers', 'total_orders', total_orders FROM orders_page
    UNION ALL SELECT 'customers', 'distinct_orders', distinct_orders FROM orders_page
    UNION ALL SELECT 'customers', 'total_customers', total_customers FROM orders_page
    UNION ALL SELECT 'customers', 'orders_per_customer', total_orders / nullif(total_customers, 0) FROM orders_page
    UNION ALL SELECT 'delivery', 'avg_delivery_days', avg_delivery_days FROM delivery_page
    UNION ALL SELECT 'delivery', 'late_deliveries', late_deliveries FROM delivery_page
    UNION ALL SELECT 'delivery', 'known_rows', known_rows FROM delivery_page
    UNION ALL SELECT 'delivery', 'total_orders', total_orders FROM delivery_page
    UNION ALL SELECT 'sellers', 'total_sellers', total_sellers FROM orders_page
    UNION ALL SELECT 'sellers', 'revenue', revenue FROM orders_page
    UNION ALL SELECT 'reviews', 'avg_review_score', avg_review_score FROM reviews_page
    UNION ALL SELECT 'reviews', 'review_count', review_count FROM reviews_page
    UNION ALL SELECT 'reviews', 'total_orders', total_orders FROM orders_page
)
