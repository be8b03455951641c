SELECT *
FROM raw_customers
WHERE (length(customer_id) > 50
       OR length(customer_unique_id) > 50
       OR length(customer_city) > 100
       OR length(customer_state) > 2) IS NOT TRUE
  AND customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY customer_unique_id, customer_zip_code_prefix, customer_city, customer_state) = 1
