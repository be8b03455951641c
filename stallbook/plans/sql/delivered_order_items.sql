-- uses: screened_order_items
SELECT * EXCLUDE (record_id, reason) FROM screened_order_items WHERE reason IS NULL
