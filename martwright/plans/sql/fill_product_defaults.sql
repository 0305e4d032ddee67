-- over: marketplace model
SELECT * FROM products_filled
