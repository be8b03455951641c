-- uses: staged_reviews
SELECT hour(review_answer_timestamp)::INT AS hour, count(*) AS reviews
FROM staged_reviews
GROUP BY ALL
