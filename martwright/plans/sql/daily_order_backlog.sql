-- over: marketplace model
WITH days AS (
    SELECT order_id, customer_id, order_purchase_timestamp::DATE AS bought, order_delivered_carrier_date::DATE AS sent,
           order_delivered_customer_date::DATE AS delivered, order_estimated_delivery_date::DATE AS estimated
    FROM imputed
),
open_days AS (
    SELECT *, unnest(generate_series(bought, delivered - 1, INTERVAL 1 DAY))::DATE AS day FROM days WHERE delivered > bought
)
SELECT o.day, c.customer_state, count(*) AS open_orders,
       count(*) FILTER (o.sent > o.day) AS at_seller,
       count(*) FILTER (o.sent <= o.day) AS in_transit,
       count(*) FILTER (o.estimated < o.day) AS overdue
FROM open_days o LEFT JOIN customer_accounts c USING (customer_id)
GROUP BY o.day, c.customer_state
