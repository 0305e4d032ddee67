-- over: marketplace model
WITH orders AS (
    SELECT o.order_id, a.customer_unique_id, o.order_purchase_timestamp
    FROM current_orders o JOIN customer_accounts a ON a.customer_id = o.customer_id
),
spend AS (
    SELECT o.customer_unique_id, sum(CAST(i.price AS DECIMAL(20, 6))) AS money
    FROM orders o JOIN items_distinct i ON i.order_id = o.order_id GROUP BY 1
),
per AS (
    SELECT o.customer_unique_id,
           CAST(floor(epoch_us(TIMESTAMP '2018-10-18 00:00:00' - max(o.order_purchase_timestamp)) / 86400e6) AS INTEGER) AS recency_days,
           count(DISTINCT o.order_id) AS frequency, coalesce(any_value(s.money), 0) AS money
    FROM orders o LEFT JOIN spend s USING (customer_unique_id) GROUP BY 1
),
ranked AS (
    SELECT *, rank() OVER (ORDER BY recency_days) AS rr, rank() OVER (ORDER BY frequency) AS fr,
           rank() OVER (ORDER BY money) AS mr, count(*) OVER () AS n
    FROM per
)
SELECT customer_unique_id, recency_days, frequency, CAST(round(money, 2) AS DOUBLE) AS monetary,
       CAST(5 - floor(5 * (rr - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS m_score
FROM ranked
