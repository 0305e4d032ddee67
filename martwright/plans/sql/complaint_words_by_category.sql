-- over: marketplace model
WITH reviews AS (
    SELECT row_number() OVER () AS id, order_id, review_score <= 2 AS low,
           list_distinct(regexp_extract_all(nfc_normalize(lower(concat_ws(' ', review_comment_title, review_comment_message))), '[\p{L}\p{M}]+')) AS words
    FROM (SELECT DISTINCT * FROM order_reviews)
),
told AS (
    SELECT DISTINCT r.id, r.low, r.words, p.product_category_name_english AS category
    FROM reviews r JOIN order_items i USING (order_id) JOIN dim_product p ON p.productID_BK = i.product_id
    WHERE len(r.words) > 0
),
whole AS (SELECT category, count(*) AS n, count(*) FILTER (low) AS low FROM told GROUP BY category),
per_word AS (
    SELECT category, word, count(*) AS reviews, count(*) FILTER (low) AS low_reviews
    FROM (SELECT category, low, unnest(words) AS word FROM told) GROUP BY category, word
)
SELECT category AS product_category_name_english, word, reviews, low_reviews,
       CASE WHEN w.low > 0 THEN (low_reviews / w.low) / (reviews / w.n) END AS lift
FROM per_word JOIN whole w USING (category)
