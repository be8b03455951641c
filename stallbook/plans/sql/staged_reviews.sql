SELECT *
FROM raw_reviews
WHERE (length(review_id) > 50
       OR length(order_id) > 50) IS NOT TRUE
