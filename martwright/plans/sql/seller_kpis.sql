-- over: marketplace model
SELECT count(DISTINCT sellerID_FK) AS total_sellers,
       CAST(round(sum(CAST(price AS DECIMAL(20, 6))), 2) AS DOUBLE) AS revenue
FROM fact_orders
