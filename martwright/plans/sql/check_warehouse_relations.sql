-- over: marketplace model
SELECT relation, count(k) AS checked_rows, count(k) FILTER (WHERE NOT found) AS orphans FROM (
    SELECT 'Fact_orders.customerID_FK' AS relation, customerID_FK AS k, customerID_FK IN (SELECT customerID_SK FROM customer_history) AS found FROM fact_orders
    UNION ALL SELECT 'Fact_orders.sellerID_FK', sellerID_FK, sellerID_FK IN (SELECT sellerID_SK FROM dim_seller) FROM fact_orders
    UNION ALL SELECT 'Fact_orders.productID_FK', productID_FK, productID_FK IN (SELECT productID_SK FROM dim_product) FROM fact_orders
    UNION ALL SELECT 'Fact_orders.paymentID_FK', paymentID_FK, paymentID_FK IN (SELECT paymentID_SK FROM dim_order_payments) FROM fact_orders
    UNION ALL SELECT 'Fact_orders.purchase_date_FK', purchase_date_FK, purchase_date_FK IN (SELECT date_sk FROM calendar_keys) FROM fact_orders
    UNION ALL SELECT 'Fact_orders.purchase_time_FK', purchase_time_FK, purchase_time_FK BETWEEN 1 AND 86400 FROM fact_orders
    UNION ALL SELECT 'Fact_orders.approved_date_FK', approved_date_FK, approved_date_FK IN (SELECT date_sk FROM calendar_keys) FROM fact_orders
    UNION ALL SELECT 'Fact_orders.approved_time_FK', approved_time_FK, approved_time_FK BETWEEN 1 AND 86400 FROM fact_orders
    UNION ALL SELECT 'Fact_orders.carrier_date_FK', carrier_date_FK, carrier_date_FK IN (SELECT date_sk FROM calendar_keys) FROM fact_orders
    UNION ALL SELECT 'Fact_orders.carrier_time_FK', carrier_time_FK, carrier_time_FK BETWEEN 1 AND 86400 FROM fact_orders
    UNION ALL SELECT 'Fact_orders.delivered_date_FK', delivered_date_FK, delivered_date_FK IN (SELECT date_sk FROM calendar_keys) FROM fact_orders
    UNION ALL SELECT 'Fact_orders.delivered_time_FK', delivered_time_FK, delivered_time_FK BETWEEN 1 AND 86400 FROM fact_orders
    UNION ALL SELECT 'Fact_orders.estimated_date_FK', estimated_date_FK, estimated_date_FK IN (SELECT date_sk FROM calendar_keys) FROM fact_orders
    UNION ALL SELECT 'Fact_orders.estimated_time_FK', estimated_time_FK, estimated_time_FK BETWEEN 1 AND 86400 FROM fact_orders
    UNION ALL SELECT 'Fact_reviews.customerID_FK', customerID_FK, customerID_FK IN (SELECT customerID_SK FROM customer_history) FROM fact_reviews
    UNION ALL SELECT 'Fact_reviews.review_date_FK', review_date_FK, review_date_FK IN (SELECT date_sk FROM calendar_keys) FROM fact_reviews
    UNION ALL SELECT 'Fact_reviews.review_time_FK', review_time_FK, review_time_FK BETWEEN 1 AND 86400 FROM fact_reviews
) GROUP BY relation
