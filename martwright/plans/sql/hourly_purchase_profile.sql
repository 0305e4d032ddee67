-- over: marketplace model
SELECT c."DayOfWeek", lpad(CAST((f.purchase_time_FK - 1) // 3600 AS VARCHAR), 2, '0') AS "MilitaryHour",
       count(DISTINCT f.orderID_BK) AS distinct_orders, count(*) AS item_rows,
       CAST(round(sum(CAST(f.price AS DECIMAL(20, 6))), 2) AS DOUBLE) AS revenue
FROM fact_orders f JOIN calendar c ON c.date_sk = f.purchase_date_FK
GROUP BY 1, 2
