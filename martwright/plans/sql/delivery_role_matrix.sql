-- over: marketplace model
SELECT p."Year" AS purchase_year, p."Month" AS purchase_month, d."Year" AS delivered_year, d."Month" AS delivered_month,
       count(*) AS item_rows, count(DISTINCT f.orderID_BK) AS distinct_orders
FROM fact_orders f JOIN calendar p ON p.date_sk = f.purchase_date_FK JOIN calendar d ON d.date_sk = f.delivered_date_FK
GROUP BY 1, 2, 3, 4
