-- uses: typed_reviews
SELECT * EXCLUDE (unparsable),
       CASE WHEN unparsable THEN 'unparsable'
            WHEN length(review_id) > 50
                 OR length(order_id) > 50 THEN 'too_long' END AS reason
FROM typed_reviews
