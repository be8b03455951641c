-- uses: screened_customers
SELECT * EXCLUDE (record_id, reason) FROM screened_customers WHERE reason IS NULL
