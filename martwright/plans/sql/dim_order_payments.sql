-- over: marketplace model
SELECT CAST(paymentID_SK AS BIGINT) AS paymentID_SK, * EXCLUDE (paymentID_SK) FROM dim_order_payments
