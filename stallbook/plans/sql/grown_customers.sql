-- uses: dim_customer, delivered_customers, grown_geo
FROM dim_customer
UNION ALL
SELECT * EXCLUDE (customer_state)
FROM delivered_customers
ANTI JOIN dim_customer USING (customer_id)
SEMI JOIN grown_geo ON customer_zip_code_prefix = zip_code_prefix
WHERE customer_unique_id IS NOT NULL
