-- Daily review counts over distinct (review, order) pairs.
SELECT CAST(review_creation_date AS DATE) AS review_day, count(*) AS reviews, CAST(sum(review_score) AS BIGINT) AS score_sum,
       sum(review_score) / count(*) AS avg_score, count(*) FILTER (WHERE review_score <= 2) AS low_scores
FROM (SELECT review_id, order_id, any_value(review_score) AS review_score, any_value(review_creation_date) AS review_creation_date
      FROM order_reviews GROUP BY review_id, order_id)
GROUP BY 1
