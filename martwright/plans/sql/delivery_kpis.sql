-- over: marketplace model
SELECT avg(days) FILTER (WHERE known) AS avg_delivery_days,
       count(*) FILTER (WHERE known AND dd > ed) AS late_deliveries,
       count(*) FILTER (WHERE known) AS known_rows, count(*) AS total_orders
FROM (SELECT f.delivered_date_FK <> -1 AS known, d.d - p.d AS days, d.d AS dd, e.d AS ed
      FROM fact_orders f JOIN key_dates p ON p.date_sk = f.purchase_date_FK
      LEFT JOIN key_dates d ON d.date_sk = f.delivered_date_FK
      LEFT JOIN key_dates e ON e.date_sk = f.estimated_date_FK)
