-- over: marketplace model
SELECT * FROM (
    WITH first_current AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) AS rn
        FROM order_headers WHERE extracted_at <= TIMESTAMP '2018-07-01 00:00:00'
    ) WHERE rn = 1
),
first_imputed AS (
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
    FROM first_current
),
first_role_keys AS (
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
    FROM first_imputed o
),
first_lines AS (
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
    FROM first_role_keys o
    JOIN items_distinct i ON i.order_id = o.order_id
    LEFT JOIN current_customer_keys ck ON ck.customer_id = o.customer_id
    LEFT JOIN dim_seller ds ON ds.sellerID_BK = i.seller_id
    LEFT JOIN dim_product dp ON dp.productID_BK = i.product_id
    LEFT JOIN first_payment fp ON fp.order_id = o.order_id
),
first_run AS (
    SELECT max(purchase_ts) AS watermark, count(*) AS loaded FROM first_lines WHERE reason IS NULL
)
    SELECT CAST((SELECT loaded FROM first_run) + row_number() OVER (ORDER BY orderID_BK, order_item_BK) AS BIGINT) AS order_item_SK,
           * EXCLUDE (reason, purchase_ts)
    FROM fact_lines
    WHERE reason IS NULL AND purchase_ts > (SELECT watermark FROM first_run)
)
