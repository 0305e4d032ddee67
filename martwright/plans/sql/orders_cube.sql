-- over: marketplace model
SELECT CASE GROUPING(customer_state, customer_city, seller_state, product_category_name_english, payment_type, "Year", "Quarter", "Month", "MilitaryHour")
         WHEN 511 THEN 'all' WHEN 255 THEN 'customer_state' WHEN 127 THEN 'customer_city' WHEN 447 THEN 'seller_state'
         WHEN 479 THEN 'category' WHEN 495 THEN 'payment_type' WHEN 503 THEN 'year' WHEN 499 THEN 'quarter'
         WHEN 497 THEN 'month' WHEN 510 THEN 'hour' END AS level,
       customer_state, customer_city, seller_state, product_category_name_english, payment_type,
       "Year", "Quarter", "Month", "MilitaryHour",
       count(*) AS item_rows,
       CAST(round(sum(CAST(price AS DECIMAL(20, 6))), 2) AS DOUBLE) AS price_sum,
       CAST(round(sum(CAST(freight_value AS DECIMAL(20, 6))), 2) AS DOUBLE) AS freight_sum
FROM (
    SELECT h.customer_state, h.customer_city, s.seller_state, p.product_category_name_english, pay.payment_type,
           c."Year", c."Quarter", c."Month", lpad(CAST((f.purchase_time_FK - 1) // 3600 AS VARCHAR), 2, '0') AS "MilitaryHour",
           f.price, f.freight_value
    FROM fact_orders f
    LEFT JOIN customer_history h ON h.customerID_SK = f.customerID_FK
    LEFT JOIN dim_seller s ON s.sellerID_SK = f.sellerID_FK
    LEFT JOIN dim_product p ON p.productID_SK = f.productID_FK
    LEFT JOIN dim_order_payments pay ON pay.paymentID_SK = f.paymentID_FK
    LEFT JOIN calendar c ON c.date_sk = f.purchase_date_FK
)
GROUP BY GROUPING SETS ((), (customer_state), (customer_state, customer_city), (seller_state),
                        (product_category_name_english), (payment_type), ("Year"), ("Year", "Quarter"),
                        ("Year", "Quarter", "Month"), ("MilitaryHour"))
