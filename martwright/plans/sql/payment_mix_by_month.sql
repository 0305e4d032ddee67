-- over: marketplace model
WITH per AS (
    SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month, p.payment_type, count(*) AS payments,
           sum(CAST(p.payment_value AS DECIMAL(20, 6))) AS v, avg(p.payment_installments) AS avg_installments
    FROM (SELECT DISTINCT * FROM order_payments) p JOIN current_orders o ON o.order_id = p.order_id
    GROUP BY 1, 2
)
SELECT purchase_month, payment_type, payments, CAST(round(v, 2) AS DOUBLE) AS value,
       CASE WHEN sum(v) OVER (PARTITION BY purchase_month) <> 0
            THEN CAST(v AS DOUBLE) / CAST(sum(v) OVER (PARTITION BY purchase_month) AS DOUBLE) END AS value_share,
       avg_installments
FROM per
