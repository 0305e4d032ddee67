-- over: marketplace model
SELECT orderID_BK, order_item_BK, reason FROM fact_lines WHERE reason IS NOT NULL
