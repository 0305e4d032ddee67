-- over: marketplace model
SELECT h.customer_state, count(*) AS reviews,
       avg(epoch(r.review_answer_timestamp - r.review_creation_date) / 3600.0) AS avg_answer_hours,
       max(epoch(r.review_answer_timestamp - r.review_creation_date) / 3600.0) AS max_answer_hours,
       count(*) FILTER (WHERE epoch(r.review_answer_timestamp - r.review_creation_date) / 3600.0 <= 24) / count(*) AS answered_within_day
FROM (SELECT review_id, order_id, any_value(review_creation_date) AS review_creation_date,
             any_value(review_answer_timestamp) AS review_answer_timestamp
      FROM order_reviews GROUP BY review_id, order_id) r
LEFT JOIN current_orders o ON o.order_id = r.order_id
LEFT JOIN customer_history h ON h.customerID_BK = o.customer_id AND h.is_current = 1
GROUP BY h.customer_state
