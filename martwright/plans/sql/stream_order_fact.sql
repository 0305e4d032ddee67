-- over: marketplace model
SELECT * EXCLUDE (order_item_SK, purchase_ts) FROM fact_orders
