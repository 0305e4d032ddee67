-- over: marketplace model
SELECT from_state, to_state, count(*) AS changes, count(*) FILTER (WHERE from_zip IS NOT DISTINCT FROM to_zip) AS same_zip
FROM (
    SELECT lag(customer_state) OVER w AS from_state, customer_state AS to_state,
           lag(customer_zip_code_prefix) OVER w AS from_zip, customer_zip_code_prefix AS to_zip,
           lag(1) OVER w AS has_prev
    FROM customer_history WINDOW w AS (PARTITION BY customerID_BK ORDER BY start_date)
) WHERE has_prev IS NOT NULL
GROUP BY from_state, to_state
