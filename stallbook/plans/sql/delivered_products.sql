-- uses: screened_products
SELECT * EXCLUDE (record_id, reason) FROM screened_products WHERE reason IS NULL
