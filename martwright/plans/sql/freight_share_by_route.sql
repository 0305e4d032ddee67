-- over: marketplace model
WITH per AS (
    SELECT s.seller_state, h.customer_state, count(*) AS item_rows,
           sum(CAST(f.price AS DECIMAL(20, 6))) AS p, sum(CAST(f.freight_value AS DECIMAL(20, 6))) AS fr
    FROM fact_orders f JOIN dim_seller s ON s.sellerID_SK = f.sellerID_FK
    JOIN customer_history h ON h.customerID_SK = f.customerID_FK GROUP BY 1, 2
)
SELECT seller_state, customer_state, item_rows, CAST(round(p, 2) AS DOUBLE) AS price_sum, CAST(round(fr, 2) AS DOUBLE) AS freight_sum,
       CASE WHEN p + fr <> 0 THEN CAST(fr AS DOUBLE) / CAST(p + fr AS DOUBLE) END AS freight_share
FROM per
