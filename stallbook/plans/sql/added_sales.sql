-- uses: candidate_sales
SELECT * EXCLUDE (bad_amount, stored_key) FROM candidate_sales WHERE NOT (bad_amount OR stored_key)
