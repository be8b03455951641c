-- uses: record_values
SELECT record_id,
       texts[1] AS seller_id,
       integers[2] AS seller_zip_code_prefix,
       texts[3] AS seller_city,
       texts[4] AS seller_state,
       (seller_zip_code_prefix IS NULL AND has_number[2]) AS unparsable
FROM record_values
WHERE feed = 'sellers'
