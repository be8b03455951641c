-- uses: record_values
SELECT record_id,
       texts[1] AS order_id,
       integers[2] AS payment_sequential,
       texts[3] AS payment_type,
       integers[4] AS payment_installments,
       try_cast(numbers[5] AS DECIMAL(10, 2)) AS payment_value,
       (payment_sequential IS NULL AND has_number[2])
           OR (payment_installments IS NULL AND has_number[4])
           OR (payment_value IS NULL AND has_number[5]) AS unparsable
FROM record_values
WHERE feed = 'payments'
