-- over: marketplace model
SELECT "Year", "Month", customer_state, product_category_name_english,
       count(*) AS item_rows, count(DISTINCT orderID_BK) AS orders, count(DISTINCT customerID_BK) AS customers,
       count(DISTINCT sellerID_BK) AS sellers, count(DISTINCT productID_BK) AS products
FROM (
    SELECT c."Year", c."Month", h.customer_state, p.product_category_name_english,
           f.orderID_BK, h.customerID_BK, s.sellerID_BK, p.productID_BK
    FROM fact_orders f
    JOIN customer_history h ON h.customerID_SK = f.customerID_FK
    JOIN dim_seller s ON s.sellerID_SK = f.sellerID_FK
    JOIN dim_product p ON p.productID_SK = f.productID_FK
    JOIN calendar c ON c.date_sk = f.purchase_date_FK
)
GROUP BY CUBE ("Year", "Month", customer_state, product_category_name_english)
HAVING count(*) > 0
