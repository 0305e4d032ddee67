-- over: marketplace model
SELECT CAST(sellerID_SK AS BIGINT) AS sellerID_SK, * EXCLUDE (sellerID_SK) FROM dim_seller
