-- over: marketplace model
SELECT coalesce(c.holiday, 'none') AS holiday, count(DISTINCT f.purchase_date_FK) AS sales_days, count(*) AS item_rows,
       CAST(round(sum(CAST(f.price AS DECIMAL(20, 6))), 2) AS DOUBLE) AS revenue,
       CAST(round(sum(CAST(f.price AS DECIMAL(20, 6))), 2) AS DOUBLE) / count(DISTINCT f.purchase_date_FK) AS revenue_per_day
FROM fact_orders f JOIN calendar c ON c.date_sk = f.purchase_date_FK
GROUP BY 1
