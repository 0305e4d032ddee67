-- over: marketplace model
SELECT * EXCLUDE (purchase_ts) FROM fact_orders
