-- uses: record_values
SELECT record_id,
       texts[1] AS product_id,
       texts[2] AS product_category_name,
       integers[3] AS product_name_lenght,
       integers[4] AS product_description_lenght,
       integers[5] AS product_photos_qty,
       integers[6] AS product_weight_g,
       integers[7] AS product_length_cm,
       integers[8] AS product_height_cm,
       integers[9] AS product_width_cm,
       (product_name_lenght IS NULL AND has_number[3])
           OR (product_description_lenght IS NULL AND has_number[4])
           OR (product_photos_qty IS NULL AND has_number[5])
           OR (product_weight_g IS NULL AND has_number[6])
           OR (product_length_cm IS NULL AND has_number[7])
           OR (product_height_cm IS NULL AND has_number[8])
           OR (product_width_cm IS NULL AND has_number[9]) AS unparsable
FROM record_values
WHERE feed = 'products'
