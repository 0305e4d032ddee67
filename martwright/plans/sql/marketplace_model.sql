-- Derived tables of the marketplace model, as common table expressions.
current_orders AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) AS rn FROM order_headers
    ) WHERE rn = 1
),
geolocation AS (
    SELECT geolocation_zip_code_prefix,
           avg(geolocation_lat) AS geolocation_lat,
           avg(geolocation_lng) AS geolocation_lng,
           max(geolocation_city) AS geolocation_city,
           max(geolocation_state) AS geolocation_state
    FROM geo_points GROUP BY geolocation_zip_code_prefix
),
seller_zips AS (
    SELECT DISTINCT seller_zip_code_prefix AS z FROM sellers
    WHERE seller_zip_code_prefix IS NOT NULL
      AND seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation)
),
customer_zips AS (
    SELECT DISTINCT customer_zip_code_prefix AS z FROM customer_accounts
    WHERE customer_zip_code_prefix IS NOT NULL
      AND customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation)
      AND customer_zip_code_prefix NOT IN (SELECT z FROM seller_zips)
),
zip_prefixes AS (
    SELECT *, 'points' AS origin FROM geolocation
    UNION ALL SELECT z, 0.0, 0.0, 'unknown', 'unknown', 'seller' FROM seller_zips
    UNION ALL SELECT z, 0.0, 0.0, 'unknown', 'unknown', 'customer' FROM customer_zips
),
products_filled AS (
    SELECT product_id,
           coalesce(product_category_name, 'unknown') AS product_category_name,
           coalesce(product_name_length, 0) AS product_name_length,
           coalesce(product_description_length, 0) AS product_description_length,
           coalesce(product_photos_qty, 0) AS product_photos_qty,
           coalesce(product_weight_g, 0) AS product_weight_g,
           coalesce(product_length_cm, 0) AS product_length_cm,
           coalesce(product_height_cm, 0) AS product_height_cm,
           coalesce(product_width_cm, 0) AS product_width_cm
    FROM products
),
category_translation AS (
    SELECT product_category_name, product_category_name_english, false AS added FROM category_names
    UNION ALL
    SELECT DISTINCT product_category_name, 'unknown', true FROM products_filled
    WHERE product_category_name NOT IN (SELECT product_category_name FROM category_names)
),
imputed AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp,
           coalesce(order_approved_at,
                    CASE WHEN order_status = 'delivered' THEN order_purchase_timestamp
                         ELSE TIMESTAMP '1900-01-01 00:00:00' END) AS order_approved_at,
           coalesce(order_delivered_carrier_date,
                    CASE WHEN order_status IN ('canceled', 'created') THEN TIMESTAMP '1900-01-01 00:00:00'
                         ELSE order_purchase_timestamp END) AS order_delivered_carrier_date,
           coalesce(order_delivered_customer_date,
                    CASE WHEN order_status IN ('canceled', 'created') THEN TIMESTAMP '1900-01-01 00:00:00'
                         ELSE order_estimated_delivery_date END) AS order_delivered_customer_date,
           order_estimated_delivery_date
    FROM current_orders
),
dim_product AS (
    SELECT row_number() OVER (ORDER BY p.product_id) AS productID_SK, p.product_id AS productID_BK,
           p.product_category_name, t.product_category_name_english
    FROM products_filled p LEFT JOIN category_translation t USING (product_category_name)
),
dim_seller AS (
    SELECT row_number() OVER (ORDER BY s.seller_id) AS sellerID_SK, s.seller_id AS sellerID_BK,
           s.seller_zip_code_prefix, s.seller_city, s.seller_state,
           z.geolocation_lat AS seller_geolocation_lat, z.geolocation_lng AS seller_geolocation_lng
    FROM sellers s LEFT JOIN zip_prefixes z ON s.seller_zip_code_prefix = z.geolocation_zip_code_prefix
),
dim_order_payments AS (
    SELECT row_number() OVER (ORDER BY order_id, payment_sequential) AS paymentID_SK, payment_sequential,
           order_id AS orderID_BK, payment_type, payment_installments
    FROM (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments FROM order_payments)
),
customer_initial AS (
    SELECT row_number() OVER (ORDER BY c.customer_id) AS customerID_SK, c.customer_id AS customerID_BK,
           c.customer_zip_code_prefix, c.customer_city, c.customer_state,
           z.geolocation_lat AS customer_geolocation_lat, z.geolocation_lng AS customer_geolocation_lng,
           TIMESTAMP '2018-11-01 00:00:00' AS start_date, CAST(NULL AS TIMESTAMP) AS end_date, 1 AS is_current
    FROM customer_accounts c LEFT JOIN zip_prefixes z ON c.customer_zip_code_prefix = z.geolocation_zip_code_prefix
),
customer_updates_located AS (
    SELECT DISTINCT u.customer_id, u.customer_zip_code_prefix, u.customer_city, u.customer_state,
           z.geolocation_lat AS customer_geolocation_lat, z.geolocation_lng AS customer_geolocation_lng, u.extracted_at
    FROM customer_updates u LEFT JOIN zip_prefixes z ON u.customer_zip_code_prefix = z.geolocation_zip_code_prefix
),
customer_states AS (
    SELECT customerID_BK AS customer_id, customer_zip_code_prefix AS zip, customer_city AS city,
           customer_state AS state, customer_geolocation_lat AS lat, customer_geolocation_lng AS lng,
           0 AS stage, start_date AS state_at, customerID_SK AS sk
    FROM customer_initial
    UNION ALL
    SELECT customer_id, customer_zip_code_prefix, customer_city, customer_state,
           customer_geolocation_lat, customer_geolocation_lng, 1, extracted_at, NULL
    FROM customer_updates_located
),
customer_classified AS (
    SELECT *,
           (lag(stage) OVER w) IS NULL AS first_state,
           ((lag(zip) OVER w) IS NOT DISTINCT FROM zip AND (lag(city) OVER w) IS NOT DISTINCT FROM city
            AND (lag(state) OVER w) IS NOT DISTINCT FROM state AND (lag(lat) OVER w) IS NOT DISTINCT FROM lat
            AND (lag(lng) OVER w) IS NOT DISTINCT FROM lng) AS same_as_before
    FROM customer_states
    WINDOW w AS (PARTITION BY customer_id ORDER BY stage, state_at)
),
customer_changes AS (
    SELECT customer_id, state_at AS extracted_at,
           CASE WHEN first_state THEN 'new' WHEN same_as_before THEN 'unchanged' ELSE 'changed' END AS change_type
    FROM customer_classified WHERE stage = 1
),
customer_versions AS (
    SELECT *, lead(state_at) OVER (PARTITION BY customer_id ORDER BY stage, state_at) AS next_at
    FROM customer_classified WHERE stage = 0 OR first_state OR NOT same_as_before
),
customer_history AS (
    SELECT CAST(CASE WHEN stage = 0 THEN sk
                ELSE (SELECT count(*) FROM customer_initial)
                     + row_number() OVER (PARTITION BY stage ORDER BY state_at, customer_id) END AS BIGINT) AS customerID_SK,
           customer_id AS customerID_BK, zip AS customer_zip_code_prefix, city AS customer_city,
           state AS customer_state, lat AS customer_geolocation_lat, lng AS customer_geolocation_lng,
           state_at AS start_date, next_at AS end_date, CASE WHEN next_at IS NULL THEN 1 ELSE 0 END AS is_current
    FROM customer_versions
),
current_customer_keys AS (
    SELECT customerID_BK AS customer_id, customerID_SK AS customerID_FK FROM customer_history WHERE is_current = 1
),
calendar_keys AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk
    FROM range(TIMESTAMP '2015-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) t(d)
    UNION ALL SELECT -1
),
items_distinct AS (SELECT DISTINCT * FROM order_items),
first_payment AS (
    SELECT orderID_BK AS order_id, arg_min(paymentID_SK, payment_sequential) AS paymentID_FK
    FROM dim_order_payments GROUP BY orderID_BK
),
role_keys AS (
    SELECT o.*,
        CASE WHEN CAST(order_purchase_timestamp AS DATE) = DATE '1900-01-01' THEN -1 ELSE CAST(strftime(order_purchase_timestamp, '%Y%m%d') AS INTEGER) END AS purchase_date_FK,
        CAST(hour(order_purchase_timestamp) * 3600 + minute(order_purchase_timestamp) * 60 + second(order_purchase_timestamp) + 1 AS INTEGER) AS purchase_time_FK,
        CASE WHEN CAST(order_approved_at AS DATE) = DATE '1900-01-01' THEN -1 ELSE CAST(strftime(order_approved_at, '%Y%m%d') AS INTEGER) END AS approved_date_FK,
        CAST(hour(order_approved_at) * 3600 + minute(order_approved_at) * 60 + second(order_approved_at) + 1 AS INTEGER) AS approved_time_FK,
        CASE WHEN CAST(order_delivered_carrier_date AS DATE) = DATE '1900-01-01' THEN -1 ELSE CAST(strftime(order_delivered_carrier_date, '%Y%m%d') AS INTEGER) END AS carrier_date_FK,
        CAST(hour(order_delivered_carrier_date) * 3600 + minute(order_delivered_carrier_date) * 60 + second(order_delivered_carrier_date) + 1 AS INTEGER) AS carrier_time_FK,
        CASE WHEN CAST(order_delivered_customer_date AS DATE) = DATE '1900-01-01' THEN -1 ELSE CAST(strftime(order_delivered_customer_date, '%Y%m%d') AS INTEGER) END AS delivered_date_FK,
        CAST(hour(order_delivered_customer_date) * 3600 + minute(order_delivered_customer_date) * 60 + second(order_delivered_customer_date) + 1 AS INTEGER) AS delivered_time_FK,
        CASE WHEN CAST(order_estimated_delivery_date AS DATE) = DATE '1900-01-01' THEN -1 ELSE CAST(strftime(order_estimated_delivery_date, '%Y%m%d') AS INTEGER) END AS estimated_date_FK,
        CAST(hour(order_estimated_delivery_date) * 3600 + minute(order_estimated_delivery_date) * 60 + second(order_estimated_delivery_date) + 1 AS INTEGER) AS estimated_time_FK
    FROM imputed o
),
fact_lines AS (
    SELECT i.order_id AS orderID_BK, i.order_item_id AS order_item_BK,
           ck.customerID_FK, ds.sellerID_SK AS sellerID_FK, dp.productID_SK AS productID_FK, fp.paymentID_FK,
           o.purchase_date_FK, o.purchase_time_FK, o.approved_date_FK, o.approved_time_FK,
           o.carrier_date_FK, o.carrier_time_FK, o.delivered_date_FK, o.delivered_time_FK,
           o.estimated_date_FK, o.estimated_time_FK,
           i.price, i.freight_value, o.order_status, o.order_purchase_timestamp AS purchase_ts,
           CASE WHEN ck.customerID_FK IS NULL THEN 'customer'
                WHEN ds.sellerID_SK IS NULL THEN 'seller'
                WHEN dp.productID_SK IS NULL THEN 'product'
                WHEN fp.paymentID_FK IS NULL THEN 'payment'
                WHEN o.purchase_date_FK NOT IN (SELECT date_sk FROM calendar_keys)
                  OR o.approved_date_FK NOT IN (SELECT date_sk FROM calendar_keys)
                  OR o.carrier_date_FK NOT IN (SELECT date_sk FROM calendar_keys)
                  OR o.delivered_date_FK NOT IN (SELECT date_sk FROM calendar_keys)
                  OR o.estimated_date_FK NOT IN (SELECT date_sk FROM calendar_keys) THEN 'date'
           END AS reason
    FROM role_keys o
    JOIN items_distinct i ON i.order_id = o.order_id
    LEFT JOIN current_customer_keys ck ON ck.customer_id = o.customer_id
    LEFT JOIN dim_seller ds ON ds.sellerID_BK = i.seller_id
    LEFT JOIN dim_product dp ON dp.productID_BK = i.product_id
    LEFT JOIN first_payment fp ON fp.order_id = o.order_id
),
fact_orders AS (
    SELECT CAST(row_number() OVER (ORDER BY orderID_BK, order_item_BK) AS BIGINT) AS order_item_SK, * EXCLUDE (reason)
    FROM fact_lines WHERE reason IS NULL
),
fact_reviews AS (
    SELECT CAST(row_number() OVER (ORDER BY r.review_id, r.order_id) AS BIGINT) AS reviewID_SK,
           r.review_id AS reviewID_BK, r.order_id AS orderID_BK, ck.customerID_FK,
           CASE WHEN CAST(strftime(r.review_creation_date, '%Y%m%d') AS INTEGER) IN (SELECT date_sk FROM calendar_keys)
                THEN CAST(strftime(r.review_creation_date, '%Y%m%d') AS INTEGER) END AS review_date_FK,
           CAST(hour(r.review_creation_date) * 3600 + minute(r.review_creation_date) * 60 + second(r.review_creation_date) + 1 AS INTEGER) AS review_time_FK,
           r.review_score
    FROM (SELECT DISTINCT review_id, order_id, review_score, review_creation_date FROM order_reviews) r
    LEFT JOIN current_orders co ON co.order_id = r.order_id
    LEFT JOIN current_customer_keys ck ON ck.customer_id = co.customer_id
),
calendar AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, CAST(d AS DATE) AS "Date",
           strftime(d, '%Y') AS "Year", CAST(quarter(d) AS SMALLINT) AS "Quarter", strftime(d, '%m') AS "Month",
           strftime(d, '%B') AS "MonthName", strftime(d, '%A') AS "DayOfWeek",
           CASE WHEN month(d) = 11 AND dayofweek(d) = 4 AND (day(d) - 1) // 7 + 1 = 4 THEN 'Thanksgiving Day'
                WHEN month(d) = 12 AND day(d) = 25 THEN 'Christmas Day'
                WHEN month(d) = 10 AND day(d) = 31 THEN 'Halloween'
                WHEN month(d) = 7 AND day(d) = 4 THEN 'Independence Day'
                WHEN month(d) = 2 AND day(d) = 14 THEN 'Valentine''s Day'
                WHEN month(d) = 1 AND day(d) = 1 THEN 'New Year''s Day' END AS holiday
    FROM range(TIMESTAMP '2015-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY) t(d)
    UNION ALL SELECT -1, DATE '1900-01-01', '1900', CAST(0 AS SMALLINT), '01', 'N/A', 'N/A', NULL
),
key_dates AS (
    SELECT date_sk, "Date" AS d FROM calendar WHERE date_sk <> -1
)
