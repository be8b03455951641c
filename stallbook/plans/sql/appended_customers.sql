-- uses: dim_customer, typed_customers
SELECT *, false AS added FROM dim_customer
UNION ALL
(SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, true
 FROM typed_customers
 ANTI JOIN dim_customer USING (customer_id)
 SEMI JOIN dim_geo ON customer_zip_code_prefix = zip_code_prefix
 WHERE NOT unparsable AND length(customer_id) <= 100 AND length(customer_unique_id) <= 100
   AND coalesce(length(customer_city), 0) <= 100
 QUALIFY row_number() OVER (
     PARTITION BY customer_id
     ORDER BY customer_unique_id, customer_zip_code_prefix, customer_city) = 1)
