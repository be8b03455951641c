-- uses: record_values
SELECT record_id,
       texts[1] AS order_id,
       integers[2] AS order_item_id,
       texts[3] AS product_id,
       texts[4] AS seller_id,
       times[5] AS shipping_limit_date,
       try_cast(numbers[6] AS DECIMAL(10, 2)) AS price,
       try_cast(numbers[7] AS DECIMAL(10, 2)) AS freight_value,
       (order_item_id IS NULL AND has_number[2])
           OR (shipping_limit_date IS NULL AND has_time[5])
           OR (price IS NULL AND has_number[6])
           OR (freight_value IS NULL AND has_number[7]) AS unparsable
FROM record_values
WHERE feed = 'order_items'
