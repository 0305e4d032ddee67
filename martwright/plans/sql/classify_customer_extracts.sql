-- over: marketplace model
SELECT * FROM customer_changes
