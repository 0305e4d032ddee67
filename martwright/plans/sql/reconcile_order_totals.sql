-- over: marketplace model
WITH placed AS (
    SELECT coalesce(i.order_id, o.order_id) AS order_id, strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month,
           CASE WHEN i.order_id IS NULL THEN 'no_items' WHEN o.order_id IS NULL THEN 'no_order' ELSE coalesce(f.reason, 'loaded') END AS outcome,
           i.order_item_id, i.price, i.freight_value
    FROM (SELECT DISTINCT * FROM order_items) i
    FULL JOIN current_orders o ON o.order_id = i.order_id
    LEFT JOIN fact_lines f ON f.orderID_BK = i.order_id AND f.order_item_BK = i.order_item_id
)
SELECT purchase_month, outcome, count(DISTINCT order_id) AS orders, count(order_item_id) AS item_rows,
       coalesce(round(sum(price::DECIMAL(20, 6)), 2), 0)::DOUBLE AS price_sum,
       coalesce(round(sum(freight_value::DECIMAL(20, 6)), 2), 0)::DOUBLE AS freight_sum
FROM placed GROUP BY purchase_month, outcome
