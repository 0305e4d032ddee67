-- over: marketplace model
SELECT CAST(productID_SK AS BIGINT) AS productID_SK, productID_BK, product_category_name, product_category_name_english FROM dim_product
