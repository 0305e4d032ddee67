-- over: marketplace model
SELECT c."Month", any_value(c."MonthName") AS "MonthName", avg(r.review_score) AS avg_review_score, count(*) AS review_count
FROM fact_reviews r JOIN calendar c ON c.date_sk = r.review_date_FK
GROUP BY c."Month"
