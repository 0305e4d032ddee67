-- over: marketplace model
SELECT * FROM current_orders
