-- uses: typed_customers
WITH checked AS (
    SELECT *,
           CASE WHEN unparsable THEN 'unparsable'
                WHEN length(customer_id) > 50
                     OR length(customer_unique_id) > 50
                     OR length(customer_city) > 100
                     OR length(customer_state) > 2 THEN 'too_long'
                WHEN customer_id IS NULL THEN 'null_key' END AS fault
    FROM typed_customers
)
SELECT * EXCLUDE (unparsable, fault),
       coalesce(fault, CASE WHEN row_number() OVER rivals > 1 THEN 'repeated_key' END) AS reason
FROM checked
WINDOW rivals AS (
    PARTITION BY customer_id, fault
    ORDER BY customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
             record_id)
