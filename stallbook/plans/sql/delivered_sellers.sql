-- uses: screened_sellers
SELECT * EXCLUDE (record_id, reason) FROM screened_sellers WHERE reason IS NULL
