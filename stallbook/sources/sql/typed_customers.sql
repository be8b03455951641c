-- uses: record_values
SELECT record_id,
       texts[1] AS customer_id,
       texts[2] AS customer_unique_id,
       integers[3] AS customer_zip_code_prefix,
       texts[4] AS customer_city,
       texts[5] AS customer_state,
       (customer_zip_code_prefix IS NULL AND has_number[3]) AS unparsable
FROM record_values
WHERE feed = 'customers'
