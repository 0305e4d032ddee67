-- over: marketplace model
SELECT CASE GROUPING(customer_state, customer_city, "Year", "Quarter", "Month", "MilitaryHour")
         WHEN 63 THEN 'all' WHEN 31 THEN 'customer_state' WHEN 15 THEN 'customer_city' WHEN 55 THEN 'year'
         WHEN 51 THEN 'quarter' WHEN 49 THEN 'month' WHEN 62 THEN 'hour' END AS level,
       customer_state, customer_city, "Year", "Quarter", "Month", "MilitaryHour",
       count(*) AS review_count, CAST(sum(review_score) AS BIGINT) AS score_sum,
       sum(review_score) / count(*) AS score_mean
FROM (
    SELECT h.customer_state, h.customer_city, c."Year", c."Quarter", c."Month",
           lpad(CAST((r.review_time_FK - 1) // 3600 AS VARCHAR), 2, '0') AS "MilitaryHour", r.review_score
    FROM fact_reviews r
    LEFT JOIN customer_history h ON h.customerID_SK = r.customerID_FK
    LEFT JOIN calendar c ON c.date_sk = r.review_date_FK
)
GROUP BY GROUPING SETS ((), (customer_state), (customer_state, customer_city), ("Year"), ("Year", "Quarter"),
                        ("Year", "Quarter", "Month"), ("MilitaryHour"))
