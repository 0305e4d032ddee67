-- Items handed to the carrier by their shipping limit, per seller and purchase month.
SELECT i.seller_id, strftime(o.order_purchase_timestamp, '%Y-%m') AS purchase_month,
       count(*) AS items,
       count(*) FILTER (WHERE o.order_delivered_carrier_date IS NOT NULL) AS handed_over,
       count(*) FILTER (WHERE o.order_delivered_carrier_date <= i.shipping_limit_date) AS on_time,
       count(*) FILTER (WHERE o.order_delivered_carrier_date <= i.shipping_limit_date)
         / nullif(count(*) FILTER (WHERE o.order_delivered_carrier_date IS NOT NULL), 0) AS on_time_share
FROM (SELECT DISTINCT * FROM order_items) i
JOIN (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) AS rn FROM order_headers
      ) WHERE rn = 1) o ON o.order_id = i.order_id
GROUP BY 1, 2
