-- over: marketplace model
SELECT CAST(customerID_SK AS BIGINT) AS customerID_SK, * EXCLUDE (customerID_SK) FROM customer_initial
