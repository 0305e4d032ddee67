-- over: marketplace model
SELECT r.avg_review_score, r.review_count, o.total_orders
FROM (SELECT avg(review_score) AS avg_review_score, count(*) AS review_count FROM fact_reviews) r,
     (SELECT count(*) AS total_orders FROM fact_orders) o
