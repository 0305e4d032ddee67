-- over: marketplace model
SELECT * FROM fact_reviews
