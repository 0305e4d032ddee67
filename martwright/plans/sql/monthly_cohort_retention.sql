-- over: marketplace model
WITH active AS (
    SELECT DISTINCT a.customer_unique_id AS person,
           year(o.order_purchase_timestamp) * 12 + month(o.order_purchase_timestamp) - 1 AS m
    FROM current_orders o JOIN customer_accounts a ON a.customer_id = o.customer_id
),
firsts AS (SELECT person, min(m) AS c FROM active GROUP BY person),
sizes AS (SELECT c, count(*) AS cohort_size FROM firsts GROUP BY c)
SELECT printf('%04d-%02d', f.c // 12, f.c % 12 + 1) AS cohort, CAST(a.m - f.c AS INTEGER) AS months_since,
       count(*) AS active_persons, any_value(s.cohort_size) AS cohort_size, count(*) / any_value(s.cohort_size) AS retention
FROM active a JOIN firsts f USING (person) JOIN sizes s ON s.c = f.c
GROUP BY f.c, a.m - f.c
