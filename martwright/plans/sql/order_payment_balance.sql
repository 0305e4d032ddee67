WITH cost AS (
    SELECT order_id, sum(round(price::DECIMAL(20, 6), 2) + round(freight_value::DECIMAL(20, 6), 2)) AS cost
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
),
paid AS (
    SELECT order_id, sum(round(payment_value::DECIMAL(20, 6), 2)) AS paid
    FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id
),
status AS (SELECT order_id, arg_max(order_status, extracted_at) AS order_status FROM order_headers GROUP BY order_id)
SELECT
    order_id,
    order_status,
    coalesce(cost, 0)::DOUBLE AS items_value,
    coalesce(paid, 0)::DOUBLE AS paid_value,
    (coalesce(paid, 0) - coalesce(cost, 0))::DOUBLE AS difference,
    CASE WHEN cost IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payment' WHEN paid = cost THEN 'balanced'
         WHEN paid < cost THEN 'underpaid' ELSE 'overpaid' END AS finding
FROM cost FULL JOIN paid USING (order_id) LEFT JOIN status USING (order_id)
