-- uses: sales, staged_reviews
WITH scores AS (
    SELECT order_id,
           first(review_score ORDER BY review_answer_timestamp DESC NULLS LAST, review_score)
               AS score
    FROM staged_reviews
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY order_id
)
SELECT category, count(*) AS orders, count(score) AS reviewed_orders,
       count(*) FILTER (score IN (1, 2)) AS low_orders,
       (((200 * sum(score) + reviewed_orders)
         // nullif(2 * reviewed_orders, 0))::BIGINT * 0.01)::DECIMAL(3, 2) AS avg_score
FROM (SELECT DISTINCT order_id, category FROM sales) LEFT JOIN scores USING (order_id)
GROUP BY category
