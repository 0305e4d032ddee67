-- Distinct reviews with placeholder words for missing text.
SELECT review_id, order_id, review_score,
       coalesce(review_comment_title, 'no_title') AS review_comment_title,
       coalesce(review_comment_message, 'no_message') AS review_comment_message,
       review_creation_date, review_answer_timestamp
FROM (SELECT DISTINCT * FROM order_reviews)
