-- uses: screened_reviews
SELECT * EXCLUDE (record_id, reason) FROM screened_reviews WHERE reason IS NULL
