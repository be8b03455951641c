SELECT *
FROM raw_products
WHERE (length(product_id) > 50
       OR length(product_category_name) > 100) IS NOT TRUE
  AND product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY product_category_name, product_name_lenght, product_description_lenght,
             product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
             product_width_cm) = 1
