-- uses: record_values
SELECT record_id,
       texts[1] AS review_id,
       texts[2] AS order_id,
       integers[3] AS review_score,
       texts[4] AS review_comment_title,
       texts[5] AS review_comment_message,
       times[6] AS review_creation_date,
       times[7] AS review_answer_timestamp,
       (review_score IS NULL AND has_number[3])
           OR (review_creation_date IS NULL AND has_time[6])
           OR (review_answer_timestamp IS NULL AND has_time[7]) AS unparsable
FROM record_values
WHERE feed = 'reviews'
