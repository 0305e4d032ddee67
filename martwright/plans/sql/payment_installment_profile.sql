WITH payments AS (SELECT DISTINCT * FROM order_payments),
totals AS (SELECT order_id, round(sum(payment_value::DECIMAL(20, 6)), 2) AS whole FROM payments GROUP BY order_id)
SELECT
    payment_type,
    CASE WHEN whole < 50 THEN 'under_50' WHEN whole < 100 THEN '50_100' WHEN whole < 200 THEN '100_200'
         WHEN whole < 500 THEN '200_500' ELSE '500_plus' END AS value_band,
    count(*) AS payments,
    count(DISTINCT order_id) AS orders,
    round(sum(payment_value::DECIMAL(20, 6)), 2)::DOUBLE AS value,
    avg(payment_installments) AS avg_installments,
    max(payment_installments) AS max_installments,
    avg(CASE WHEN payment_installments > 1 THEN 1.0 ELSE 0.0 END) AS installment_share
FROM payments JOIN totals USING (order_id)
GROUP BY ALL
