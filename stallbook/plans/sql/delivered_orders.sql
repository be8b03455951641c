-- uses: screened_orders
SELECT * EXCLUDE (record_id, reason) FROM screened_orders WHERE reason IS NULL
