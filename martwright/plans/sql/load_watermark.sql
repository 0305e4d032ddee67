-- over: marketplace model
SELECT max(purchase_ts) AS watermark, count(*) AS fact_rows FROM fact_orders
