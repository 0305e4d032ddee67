-- over: marketplace model
SELECT review_score, count(*) AS reviews, count(*) / sum(count(*)) OVER () AS share
FROM fact_reviews GROUP BY review_score
