-- over: marketplace model
SELECT c."Month" AS "Month", any_value(c."MonthName") AS "MonthName",
       CAST(round(sum(CAST(f.price AS DECIMAL(20, 6))), 2) AS DOUBLE) AS revenue, count(*) AS item_rows
FROM fact_orders f JOIN calendar c ON c.date_sk = f.purchase_date_FK
GROUP BY c."Month"
