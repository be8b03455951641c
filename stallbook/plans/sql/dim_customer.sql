-- uses: staged_customers, dim_geo
SELECT * EXCLUDE (customer_state)
FROM staged_customers
WHERE customer_unique_id IS NOT NULL
  AND customer_zip_code_prefix IN (SELECT zip_code_prefix FROM dim_geo)
