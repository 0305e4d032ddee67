-- over: marketplace model
SELECT CAST(row_number() OVER (ORDER BY rev DESC, product_category_name_english) AS INTEGER) AS rank,
       product_category_name_english, CAST(round(rev, 2) AS DOUBLE) AS revenue
FROM (SELECT p.product_category_name_english, sum(CAST(f.price AS DECIMAL(20, 6))) AS rev
      FROM fact_orders f JOIN dim_product p ON p.productID_SK = f.productID_FK GROUP BY 1)
ORDER BY rev DESC, product_category_name_english LIMIT 10
