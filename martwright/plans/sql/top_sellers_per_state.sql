-- over: marketplace model
SELECT seller_state, rank, sellerID_BK, CAST(round(rev, 2) AS DOUBLE) AS revenue FROM (
    SELECT s.seller_state, s.sellerID_BK, sum(CAST(f.price AS DECIMAL(20, 6))) AS rev,
           CAST(row_number() OVER (PARTITION BY s.seller_state ORDER BY sum(CAST(f.price AS DECIMAL(20, 6))) DESC, s.sellerID_BK) AS INTEGER) AS rank
    FROM fact_orders f JOIN dim_seller s ON s.sellerID_SK = f.sellerID_FK GROUP BY 1, 2
) WHERE rank <= 3
