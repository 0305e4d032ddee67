-- over: marketplace model
SELECT CAST(row_number() OVER (ORDER BY rev DESC, sellerID_BK) AS INTEGER) AS rank, sellerID_BK,
       CAST(round(rev, 2) AS DOUBLE) AS revenue, item_rows
FROM (SELECT s.sellerID_BK, sum(CAST(f.price AS DECIMAL(20, 6))) AS rev, count(*) AS item_rows
      FROM fact_orders f JOIN dim_seller s ON s.sellerID_SK = f.sellerID_FK GROUP BY 1)
ORDER BY rev DESC, sellerID_BK LIMIT 10
