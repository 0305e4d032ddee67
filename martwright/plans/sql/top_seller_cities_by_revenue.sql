-- over: marketplace model
SELECT CAST(row_number() OVER (ORDER BY rev DESC, seller_city) AS INTEGER) AS rank, seller_city,
       CAST(round(rev, 2) AS DOUBLE) AS revenue
FROM (SELECT s.seller_city, sum(CAST(f.price AS DECIMAL(20, 6))) AS rev
      FROM fact_orders f JOIN dim_seller s ON s.sellerID_SK = f.sellerID_FK GROUP BY 1)
ORDER BY rev DESC, seller_city LIMIT 10
