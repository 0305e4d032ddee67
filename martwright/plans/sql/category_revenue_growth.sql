-- over: marketplace model
WITH per AS (
    SELECT p.product_category_name_english AS cat, (f.purchase_date_FK // 10000) * 12 + (f.purchase_date_FK // 100) % 100 - 1 AS m,
           sum(CAST(f.price AS DECIMAL(20, 6))) AS rev
    FROM fact_orders f JOIN dim_product p ON p.productID_SK = f.productID_FK GROUP BY 1, 2
)
SELECT a.cat AS product_category_name_english, printf('%04d-%02d', a.m // 12, a.m % 12 + 1) AS purchase_month,
       CAST(round(a.rev, 2) AS DOUBLE) AS revenue, CAST(round(b.rev, 2) AS DOUBLE) AS prev_revenue,
       CASE WHEN b.rev <> 0 THEN CAST(a.rev - b.rev AS DOUBLE) / CAST(b.rev AS DOUBLE) END AS growth
FROM per a LEFT JOIN per b ON b.cat = a.cat AND b.m = a.m - 1
