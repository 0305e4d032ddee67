-- over: marketplace model
WITH per AS (
    SELECT a.customer_unique_id, count(DISTINCT o.order_id) AS n
    FROM current_orders o JOIN customer_accounts a ON a.customer_id = o.customer_id GROUP BY 1
)
SELECT count(*) AS persons, count(*) FILTER (WHERE n >= 2) AS repeat_persons,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate, sum(n) / count(*) AS orders_per_person
FROM per
